"""Severity of toxic language by cumulative-link ordinal regression on words and their stems.

A feature is a word, or a beginning that several words of the text have in common:
inflected words are rare one by one, but their stem is not.  The grades 0, 1, 2, ...
share one weight per feature; ordered thresholds cut the
weighted sum into grades: P(grade > k) = sigmoid(sum - threshold k).  The model
is fitted on a bounded sample of graded documents with an L1 penalty, which
leaves weights only on features that tell grades apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
STEM_LETTERS = (4, 5, 6, 7)
SHARED_BY = (2, 3, 5, 8)


def feature_hashes(text: str | None) -> list[int]:
    """32-bit hashes of the features of a text, in lower case.

    These are its distinct words and, for each stem, how many of them begin with
    it: at least 2, 3, 5 and 8.
    """
    words = set(WORD.findall((text or "").lower()))
    features = [crc32(word.encode()) for word in words]
    for length in STEM_LETTERS:
        stems = Counter([word[:length] for word in words if len(word) >= length])
        for stem, count in stems.items():
            if count > 1:
                features += [crc32(f"{stem}-{least}".encode()) for least in SHARED_BY if count >= least]
    return features


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


@dataclass(frozen=True)
class SeverityModel:
    """Weights of features by hash and ascending thresholds, one fewer than there are grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """For each threshold, the probability that the text's grade lies above it."""
        total = sum(self.weights.get(word, 0.0) for word in feature_hashes(text))
        return sigmoid(total - self.thresholds)


def sample_graded(docs: DataFrame, grades: DataFrame, max_rows: int) -> DataFrame:
    """``grade`` and distinct ``words`` of at most ``max_rows`` graded documents.

    The rows are those with the smallest hash of their ``doc_id``; only their ids
    and grades, a bounded number, are sent to the documents.
    """
    chosen = (
        grades.where("doc_id is not null and grade >= 0")
        .groupBy(F.col("doc_id").alias("graded_doc"))
        .agg(F.max("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("graded_doc"), "graded_doc")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("graded_doc"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.array(feature_hashes(text), "<u4").tobytes() for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"grade": batch.column("grade"), "words": pa.array(words, pa.binary())})

    return texts.select("grade", "text").mapInArrow(hashed, "grade int, words binary")


def fit_weights(
    grade: np.ndarray, owner: np.ndarray, column: np.ndarray, penalty: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the columns and thresholds of the grades, by accelerated proximal gradient.

    Row ``owner[i]`` holds word ``column[i]``.  Each step goes down the
    likelihood and then shrinks the weights towards zero.
    """
    rows, words, levels = len(grade), column.max(initial=-1) + 1, np.arange(grade.max())
    above = grade[:, None] > levels
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4)
    thresholds = -np.log(share / (1 - share))
    weights = np.zeros(words)
    ahead, ahead_thresholds, momentum = weights, thresholds, 1.0
    # Frequent words step less: a diagonal bound on the curvature keeps it stable.
    reach = np.bincount(owner, minlength=rows) + 1.0
    rate = 4 * rows / np.maximum(np.bincount(column, reach[owner], words), 1) / len(levels)
    for _ in range(steps):
        total = np.bincount(owner, ahead[column], rows)
        error = sigmoid(total[:, None] - ahead_thresholds) - above
        slope = np.bincount(column, error.sum(axis=1)[owner], words) / rows
        moved = ahead - rate * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        new_thresholds = np.maximum.accumulate(ahead_thresholds + 4 / reach.mean() * error.mean(axis=0))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        ahead_thresholds = new_thresholds + (momentum - 1) / following * (new_thresholds - thresholds)
        weights, thresholds, momentum = new, new_thresholds, following
    return weights, np.sort(thresholds)


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    max_rows: int = 12_000,
    min_documents: int = 5,
    penalty: float = 0.3,
    steps: int = 300,
) -> SeverityModel:
    """Fit a :class:`SeverityModel` to ``grades`` (``doc_id``, ``grade`` from 0 up).

    The model sees at most ``max_rows`` documents and words of at least
    ``min_documents`` of them.  ``penalty``, divided by the root of their number,
    is the L1 penalty that chooses the words; their weights are then fitted anew
    with a hundredth of it, so that the choice does not flatten them.  Rows
    without a grade or ``doc_id`` are left out; with fewer than two grades every
    document gets severity 0.
    """
    rows = sample_graded(docs, grades, max_rows).collect()
    grade = np.array([row["grade"] for row in rows], dtype=int)
    if len(set(grade.tolist())) < 2:
        return SeverityModel({}, np.full(1, np.inf))
    words = [np.frombuffer(row["words"], "<u4") for row in rows]
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in words])
    known, column, held = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
    kept, thresholds = held >= min_documents, np.zeros(0)
    for shrink in (penalty, penalty / 100):
        use = kept[column]
        weights = np.zeros(len(known))
        weights[kept], thresholds = fit_weights(
            grade, owner[use], (np.cumsum(kept) - 1)[column[use]], shrink / np.sqrt(len(rows)), steps
        )
        kept = weights != 0
    return SeverityModel(dict(zip(known[kept].tolist(), weights[kept].tolist())), thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (likeliest) and ``toxic`` to ``docs``.

    ``toxic`` is true where a grade above 0 is likelier than not.  A null text
    counts as empty.  The new columns replace columns of the same name.
    """

    @F.pandas_udf("severity double, grade int, toxic boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        above = np.array([model.above(text) for text in texts]).reshape(len(texts), -1)
        edges = np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))])
        likeliest = (edges[:, :-1] - edges[:, 1:]).argmax(axis=1)
        return pd.DataFrame({"severity": above.sum(axis=1), "grade": likeliest, "toxic": above[:, 0] > 0.5})

    judged = docs.withColumn("__judged", judge(F.col("text")))
    for name in ("severity", "grade", "toxic"):
        judged = judged.withColumn(name, F.col("__judged")[name])
    return judged.drop("__judged")
