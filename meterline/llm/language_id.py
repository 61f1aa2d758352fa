"""Language of a text in two steps: its language family, then the language within it.

Both steps let linear support vector machines vote, one for each pair of
families or of related languages.  Their features are the shares of byte
trigrams in the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Language families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}
UNDETERMINED = "und"
BUCKETS = 4096
BYTES_AT_ONCE = 1 << 20


def trigram_shares(text: str) -> np.ndarray:
    """The share of each hashed byte trigram of a text in lower case, as square roots."""
    data = np.frombuffer(f"  {text.lower()} ".encode(), dtype=np.uint8)
    counts = np.zeros(BUCKETS)
    for low in range(0, len(data) - 2, BYTES_AT_ONCE):
        part = data[low : low + BYTES_AT_ONCE + 2].astype(np.uint32)
        code = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(code >> 20, minlength=BUCKETS)
    return np.sqrt(counts / counts.sum())


def fit_svm(features: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss.

    Both classes weigh the same, whatever their sizes.  Accelerated gradient
    descent; rows of ``features`` have unit length, which bounds the step.
    """
    rows = np.hstack([features, np.ones((len(features), 1))])
    sign = np.where(positive, 1.0, -1.0)
    importance = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum())
    weights = ahead = np.zeros(rows.shape[1])
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (rows @ ahead))
        slope = penalty * ahead - 2 * (importance * sign * short) @ rows
        new = ahead - slope / (4 + penalty)
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


@dataclass(frozen=True)
class PairwiseVote:
    """One support vector machine for each pair of classes."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> PairwiseVote:
        """Fit every pair of the labels that occur, each on the rows of its two classes."""
        classes = tuple(sorted(set(labels.tolist())))
        fitted = []
        for first, second in combinations(classes, 2):
            own = (labels == first) | (labels == second)
            fitted.append(fit_svm(features[own], labels[own] == first))
        return cls(classes, np.array(fitted).reshape(len(fitted), features.shape[1] + 1))

    def choose(self, features: np.ndarray) -> tuple[str, float]:
        """The class that wins most pairs, and its confidence in its closest pair."""
        margins = self.weights[:, :-1] @ features + self.weights[:, -1]
        sure = 1 / (1 + np.exp(-4 * np.clip(margins, -8, 8)))
        wins = dict.fromkeys(self.classes, 0.0)
        least = dict.fromkeys(self.classes, 1.0)
        for (first, second), share in zip(combinations(self.classes, 2), sure.tolist()):
            wins[first if share >= 0.5 else second] += 1
            least[first], least[second] = min(least[first], share), min(least[second], 1 - share)
        best = max(self.classes, key=lambda name: (wins[name], least[name]))
        return best, least[best]


@dataclass(frozen=True)
class LanguageModel:
    """A vote between families and, for each family, one between its languages."""

    families: PairwiseVote | None
    languages: dict[str, PairwiseVote]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and a score from 0 to 1; ``und`` without a letter or a model."""
        if self.families is None or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        features = trigram_shares(text)
        family, sure_of_family = self.families.choose(features)
        language, sure = self.languages[family].choose(features)
        return language, sure_of_family * sure


def fit_languages(docs: DataFrame, max_rows: int = 3000) -> LanguageModel:
    """Fit a :class:`LanguageModel` to the columns ``text`` and ``lang`` of ``docs``.

    Every language is learnt.  Each gives the same number of documents, as far
    as they go: ``max_rows`` in all, but at least one for each language, those
    with the smallest hash of their ``doc_id``.  Rows without ``lang``,
    ``doc_id`` or a letter in ``text`` are left out; without any row the model
    answers ``und``.  The pairs to fit grow with the square of the number of
    families.
    """
    labelled = docs.where("lang is not null and doc_id is not null").where(F.col("text").rlike(r"\p{L}"))
    languages = labelled.select("lang").distinct().count()
    if not languages:
        return LanguageModel(None, {})
    chosen = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"), F.spark_partition_id().alias("part"))
    # First within each partition, so that no task sorts all rows of a language.
    for keys in (("lang", "part"), ("lang",)):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("hash", "doc_id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= max(1, max_rows // languages))
    ids = F.broadcast(chosen.select(F.col("doc_id").alias("chosen_doc")).distinct())
    texts = docs.select("doc_id", "text", "lang").join(ids, F.col("doc_id") == F.col("chosen_doc"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for row in batch.to_pylist() if any(map(str.isalpha, row["text"] or ""))]
            shares = [trigram_shares(row["text"]).astype("<f4").tobytes() for row in rows]
            yield pa.record_batch(
                {"lang": pa.array([row["lang"] for row in rows], pa.string()), "shares": pa.array(shares, pa.binary())}
            )

    rows = texts.where("lang is not null").select("text", "lang").mapInArrow(features, "lang string, shares binary").collect()
    if not rows:
        return LanguageModel(None, {})
    shares = np.array([np.frombuffer(row["shares"], "<f4") for row in rows])
    names = np.array([row["lang"] for row in rows])
    families = np.array([FAMILY_OF.get(name, name) for name in names.tolist()])
    within = {name: PairwiseVote.fit(shares[families == name], names[families == name]) for name in set(families.tolist())}
    return LanguageModel(PairwiseVote.fit(shares, families), within)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from nothing but the whole ``text``.

    A null text, or one without a letter, is ``und`` with score 0.  The new
    columns replace columns of the same name.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    predicted = docs.withColumn("__predicted", predict(F.col("text")))
    for name in ("lang_pred", "score"):
        predicted = predicted.withColumn(name, F.col("__predicted")[name])
    return predicted.drop("__predicted")
