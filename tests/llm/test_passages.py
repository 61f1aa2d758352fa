"""Suffix arrays and the removal of repeated passages against plain Python."""

import random

import numpy as np
import pytest
from corpus import SCHEMA, documents

from meterline.llm.suffix_array import permuted_common_prefixes, suffix_array
from meterline.llm.suffix_dedup import remove_repeated_passages


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(5)
    for case in range(400):
        text = [rng.randint(1, rng.randint(1, 4)) for _ in range(rng.randint(1, 50))]
        text = np.array((text[:3] * 17 if case % 4 == 0 else text) + [0])
        order = sorted(range(len(text)), key=lambda at: text[at:].tolist())
        array = suffix_array(text)
        assert array.tolist() == order
        shared = permuted_common_prefixes(text, array, 8)
        for low, high in zip(order, order[1:]):
            common = 0
            while max(low, high) + common < len(text) and text[low + common] == text[high + common]:
                common += 1
            assert min(common, 8) == min(shared[high], 8)


def expected(rows, length):
    """Judge distinct (doc_id, text) rows, as texts under one doc_id are documents of their own."""
    seen, result = set(), {}
    for doc_id, text in sorted({row[:2] for row in rows}, key=lambda row: (row[0] is not None, row[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            if window in seen:
                gone[at : at + length] = b"\x01" * length
            seen.add(window)
        spans = sum(1 for at in range(len(data)) if gone[at] and (at == 0 or not gone[at - 1]))
        kept = bytes(byte for byte, out in zip(data, gone) if not out)
        result[doc_id, text] = (len(data), sum(gone), spans, kept)
    return result


@pytest.mark.parametrize("shard_bytes", [1, 4_000_000])
def test_passages_that_start_earlier_are_removed(spark, shard_bytes):
    # One text for each doc_id here: the order of several is one of hashes.
    rows = [row for row in documents() if row[0] not in (None, 7)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = remove_repeated_passages(docs, shard_bytes=shard_bytes).collect()
    want = expected(rows, 100)
    assert sorted(tuple(r) for r in got) == sorted((row[0], *want[row[:2]]) for row in rows)
    assert sum(r.n_removed for r in got) > 1000


def test_odd_rows(spark):
    rows = [row for row in documents() if row[0] in (None, 7)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.n_bytes for r in got) == sorted(len((row[1] or "").encode()) for row in rows)
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
