"""Hard negatives against a scoring of all pairs."""

import random
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm.hard_negatives import mine_hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def vectors(seed=9, count=400, dims=6):
    """Vectors in groups, with equal ones, ties, other lengths and values that cannot take part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dims))
    rows = []
    for at in range(count):
        vector = (centres[at % 5] + 0.4 * rng.normal(size=dims)) * rng.choice([0.2, 1, 3])
        rows.append((at, vector.astype(np.float32).tolist() if at % 9 else [1.0] * dims, int(rng.integers(0, 3)), "clash"))
    rows += [(500, None, 1, None), (510, [None] * dims, 1, None), (520, [float("nan")] * dims, 1, None), (530, [float("inf")] * dims, 1, None)]
    rows += [(540, [1.0] * dims, None, None), (550, [], 1, None), (560, [0.0] * dims, 2, None), (570, [1.0, -1.0], 0, None), rows[10], rows[20]]
    return random.Random(seed).sample(rows, len(rows))


def expected(rows, dims=6):
    usable = {
        row[0]: (row[2], np.array([floor(256 * x) for x in row[1]] + [0] * (dims - len(row[1])), dtype=int))
        for row in rows
        if row[1] is not None and row[2] is not None and all(x is not None and isfinite(x) for x in row[1])
    }
    for anchor, (label, own) in usable.items():
        if anchor % 10 == 0:
            scores = sorted((-int(own @ other), at, kind) for at, (kind, other) in usable.items() if at != anchor)
            for positive, positive_id in [(-score, at) for score, at, kind in scores if kind == label][:5]:
                fits = [(at, -score) for score, at, kind in scores if kind != label and 30 * positive <= -100 * score <= 90 * positive]
                for rank, (at, score) in enumerate(fits[:10], 1):
                    yield anchor, positive_id, rank, at, positive, score


@pytest.mark.parametrize("at_once", [15, 1000])
def test_negatives_equal_those_of_all_pairs(spark, at_once):
    rows = vectors()
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, anchors_at_once=at_once)
    want = sorted(expected(rows))
    assert want and sorted(map(tuple, got.collect())) == want


def test_bounds_hold_for_every_score():
    rng = np.random.default_rng(4)
    codes = np.floor(100 * rng.normal(size=(60, 5)))
    norms, references = np.linalg.norm(codes, axis=1), np.eye(5)[:3]
    angles = np.arccos(codes @ references.T / norms[:, None])
    anchors = {"angles": angles[:20], "norm": norms[:20]}
    least, most = score_bounds(anchors, angles[20:], norms[20:])
    scores = codes[:20] @ codes[20:].T
    assert (scores >= least[:, None]).all() and (scores <= most[:, None]).all()


def test_no_rows_and_no_anchors(spark):
    frame = spark.createDataFrame(vectors(), SCHEMA)
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(frame, F.lit(None).cast("boolean")).count() == 0
