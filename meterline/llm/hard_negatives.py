"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are inner products of whole numbers.  Every row stores its angles to a few
reference directions.  By the triangle inequality, these and the angles of an
anchor bound the angle between both, and with the norms they bound the score of a
whole block of rows.  Blocks whose bounds miss what an anchor still looks for are
passed over; the others are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.session import fresh_dir, shared_dir

SCALE = 256
REFERENCES = 16
# Rows from which the reference directions are made; they affect speed only.
SAMPLE = 2_000
ANCHORS_AT_ONCE = 8_192
BLOCK = 256
# Room for rounding in stored angles, as a share of the product of two norms.
SLACK = 1e-5
MATCH = "anchor_id long, place int, score long, vec_id long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def to_codes(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors as a matrix of whole numbers; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    codes = np.zeros((len(vectors), dims))
    codes[np.arange(dims) < lengths[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy().astype(float))
    return codes


def angles_to(references: np.ndarray, codes: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """The angle of each row to each reference, a right one for a row of zeros."""
    return np.arccos(np.clip(codes @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def choose_references(codes: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Unit vectors that many rows lie close to: the centres of their groups."""
    norms = np.linalg.norm(codes, axis=1)
    rows = codes[norms > 0] / norms[norms > 0, None]
    if not len(rows):
        return np.eye(1, codes.shape[1])
    centres = np.unique(rows, axis=0)[:REFERENCES]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[nearest == at].sum(axis=0) for at in range(len(centres))])
        lengths = np.linalg.norm(sums, axis=1)
        centres = np.where(lengths[:, None] > 1e-9, sums / np.maximum(lengths, 1e-9)[:, None], centres)
    return centres


def usable_rows(vectors: DataFrame) -> DataFrame:
    """One row for each ``vec_id`` that has a label and a vector of finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    row = F.max(F.struct(F.col("label").cast("long").alias("label"), "embedding", "is_anchor")).alias("row")
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row).select("vec_id", "row.*")


def with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Add the stored ``angles`` and sort rows with like angles together."""
    dims = references.shape[1]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = to_codes(batch.column("embedding"), dims)
            angles = angles_to(references, codes, np.linalg.norm(codes, axis=1))
            columns = {name: batch.column(name) for name in ("vec_id", "label", "is_anchor", "embedding")}
            columns["angles"] = pa.array(list(angles.astype(np.float32)), pa.list_(pa.float32()))
            columns["nearest"] = pa.array(angles.argmin(axis=1).astype(np.int32))
            columns["angle"] = pa.array(angles.min(axis=1))
            yield pa.record_batch(columns)

    vector = rows.schema["embedding"].dataType.simpleString()
    kinds = f"vec_id long, label long, is_anchor boolean, embedding {vector}, angles array<float>, nearest int, angle double"
    return rows.mapInArrow(measured, kinds).sortWithinPartitions("nearest", "angle", "vec_id").drop("nearest", "angle")


class Matches:
    """The best rows found so far in each window of each anchor."""

    def __init__(self, windows: int, keep: int):
        self.scores = np.full((windows, keep), -np.inf)
        self.ids = np.full((windows, keep), np.iinfo(np.int64).max)

    def add(self, window: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in candidates; higher scores come first, then smaller ids."""
        changed, keep = np.unique(window), self.scores.shape[1]
        window = np.concatenate([window, np.repeat(changed, keep)])
        scores = np.concatenate([scores, self.scores[changed].ravel()])
        ids = np.concatenate([ids, self.ids[changed].ravel()])
        order = np.lexsort((ids, -scores, window))
        window = window[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        best = rank < keep
        self.scores[window[best], rank[best]] = scores[order][best]
        self.ids[window[best], rank[best]] = ids[order][best]


def search(rows: DataFrame, anchors: dict[str, np.ndarray], keep: int, same_label: bool) -> DataFrame:
    """The first ``keep`` rows in each window of scores of each anchor: ``anchor_id``, ``place``, ``score``, ``vec_id``.

    ``anchors`` holds ``id``, ``label``, ``codes``, ``norm`` and ``angles`` and, in
    ``low`` and ``high``, a column for each window (``place``).  With
    ``same_label`` rows of the anchor's label are searched, without the anchor
    itself, else all others.
    """
    sent = rows.sparkSession.sparkContext.broadcast(anchors)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        count, places = own["low"].shape
        matches = Matches(count * places, keep)
        for batch in batches:
            codes = to_codes(batch.column("embedding"), own["codes"].shape[1])
            norms = np.linalg.norm(codes, axis=1)
            angles = batch.column("angles").flatten().to_numpy().reshape(len(codes), -1)
            ids, labels = (batch.column(name).to_numpy() for name in ("vec_id", "label"))
            for start in range(0, len(codes), BLOCK):
                part = slice(start, start + BLOCK)
                low = np.maximum(own["low"], matches.scores[:, -1].reshape(count, places))
                least, most = score_bounds(own, angles[part], norms[part])
                near = np.flatnonzero(((most[:, None] >= low) & (least[:, None] <= own["high"])).any(axis=1))
                if not len(near):
                    continue
                scores = own["codes"][near] @ codes[part].T
                fits = own["label"][near, None] == labels[part]
                fits = fits & (own["id"][near, None] != ids[part]) if same_label else ~fits
                for place in range(places):
                    inside = fits & (scores >= low[near, place, None]) & (scores <= own["high"][near, place, None])
                    row, column = np.nonzero(inside)
                    if len(row):
                        matches.add(near[row] * places + place, scores[row, column], ids[part][column])
        window, at = np.nonzero(np.isfinite(matches.scores))
        yield pa.record_batch(
            {
                "anchor_id": pa.array(own["id"][window // places]),
                "place": pa.array((window % places).astype(np.int32)),
                "score": pa.array(np.clip(matches.scores[window, at], -(2.0**62), 2.0**62).astype(np.int64)),
                "vec_id": pa.array(matches.ids[window, at]),
            }
        )

    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return rows.select("vec_id", "label", "embedding", "angles").mapInArrow(found, MATCH).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def score_bounds(anchors: dict[str, np.ndarray], angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the highest score that a block of rows can have with each anchor."""
    nearest, farthest = angles.min(axis=0), angles.max(axis=0)
    own = anchors["angles"]
    smallest = np.maximum(np.maximum(own - farthest, nearest - own).max(axis=1), 0)
    largest = np.minimum(np.minimum(own + farthest, 2 * np.pi - own - nearest).min(axis=1), np.pi)
    most, least = np.cos(smallest), np.cos(largest)
    room = SLACK * anchors["norm"] * norms.max() + 1
    most = most * anchors["norm"] * np.where(most > 0, norms.max(), norms.min())
    least = least * anchors["norm"] * np.where(least < 0, norms.max(), norms.min())
    return least - room, most + room


def read_anchors(rows: DataFrame, references: np.ndarray) -> dict[str, np.ndarray]:
    """The anchors among ``rows``, a bounded number, as arrays."""
    table = rows.select("vec_id", "label", "embedding").toArrow().combine_chunks()
    vectors = table["embedding"].combine_chunks()
    codes = to_codes(vectors, references.shape[1])
    norms = np.linalg.norm(codes, axis=1)
    return {
        "id": table["vec_id"].to_numpy(),
        "label": table["label"].to_numpy(),
        "codes": codes,
        "norm": norms,
        "angles": angles_to(references, codes, norms),
    }


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a range of the positive's score.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on them.  A component x counts as the whole number floor(256 x), and
    a score is the inner product with the anchor.  An anchor's positives are the
    first ``positives`` other rows of its label; their negatives are the first
    ``negatives`` rows of another label that score from ``low_percent`` to
    ``high_percent`` of the positive.  Higher scores come first, then smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id or a label, or
    with a null, NaN or infinite component or no vector, take no part.  Of rows
    that share a ``vec_id``, the one with the largest label (then vector) does.
    A shorter vector counts as filled up with zeros.  Scores beyond 2^53 are rounded.

    All anchors are scored against all rows.  The anchors go to the tasks in
    groups of about ``anchors_at_once``, so that neither a task nor the driver
    holds more of them.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    flagged = vectors.select("vec_id", "embedding", "label", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = usable_rows(flagged).checkpoint()
    dims, count = rows.agg(F.max(F.size("embedding")), F.count_if("is_anchor")).first()
    if not count:
        return spark.createDataFrame([], RESULT)
    sample = rows.select("embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks()
    references = choose_references(to_codes(sample["embedding"].combine_chunks(), max(dims, 1)))
    rows = with_angles(rows, references).checkpoint()

    groups = -(-count // anchors_at_once)
    folder = fresh_dir(spark, "negatives")
    for group in range(groups):
        anchors = read_anchors(rows.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group)), references)
        whole = np.full((len(anchors["id"]), 1), np.inf)
        best = search(rows, anchors | {"low": -whole, "high": whole}, positives, same_label=True).checkpoint()
        windows = {name: np.full((len(whole), positives), empty) for name, empty in (("low", np.inf), ("high", -np.inf))}
        place_of = {anchor: at for at, anchor in enumerate(anchors["id"].tolist())}
        for row in best.collect():
            at = place_of[row["anchor_id"]], row["rank"] - 1
            windows["low"][at] = -(-low_percent * row["score"] // 100)
            windows["high"][at] = high_percent * row["score"] // 100
        found = search(rows, anchors | windows, negatives, same_label=False).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        own = best.select(
            "anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        )
        found.join(own, ["anchor_id", "place"]).select(RESULT.replace(" long", "").replace(" int", "").split(", ")).write.parquet(f"{folder}/{group}")
    return spark.read.schema(RESULT).parquet(*[f"{folder}/{group}" for group in range(groups)])
