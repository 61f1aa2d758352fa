"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit of their lower or of their upper half.  Of each half, 23 bits are decoded
with the binary Golay code: every value lies within three bits of exactly one
codeword, and values one bit apart always have a codeword within four bits in
common.  The numbers of these one or six codewords, with the half's other nine
bits, are keys that bring such fingerprints together; the bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import connected_components

SEED = 42
MAX_BITS = 3
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the (23, 12) Golay code.
GOLAY = 0b101011100011
SHINGLES_AT_ONCE = 1 << 16
BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a text: each bit is what most of its shingle hashes have.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - words_per_shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for low in range(0, count, SHINGLES_AT_ONCE):
        part = words[low : min(low + SHINGLES_AT_ONCE, count) + words_per_shingle - 1]
        shingles = map(b" ".join, zip(*(part[at:] for at in range(words_per_shingle)))) if count > 1 else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], dtype="<u8")
        values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        seen = np.bincount(values.ravel(), minlength=2048).reshape(8, 256)
        ones += (seen @ BIT_OF_BYTE).ravel()
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def with_fingerprint(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of each row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), words_per_shingle) for text in batch.column("text")], "u8")
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(prints.view("i8"))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 12 high bits, and up to six error patterns for each remainder.

    The patterns of at most four bits lead from a 23-bit value with that
    remainder to its codewords; missing ones repeat the first.
    """
    unit = [1 << at for at in range(11)]
    for _ in range(12):
        shifted = unit[-1] << 1
        unit.append(shifted ^ GOLAY if shifted >> 11 else shifted)
    high = np.zeros(4096, dtype=np.int64)
    for at in range(12):
        high[np.arange(4096) >> at & 1 == 1] ^= unit[11 + at]
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for bits in range(5):
        for places in combinations(range(23), bits):
            remainder = pattern = 0
            for at in places:
                remainder ^= unit[at]
                pattern |= 1 << at
            patterns[remainder].append(pattern)
    return high, np.array([(own * 6)[:6] if len(own) < 6 else own for own in patterns])


def half_keys(halves: np.ndarray) -> np.ndarray:
    """Seven keys for each 32-bit half, some of them repeated.

    Halves that differ in one bit share a key: a codeword number with the other
    nine bits, or, if the bit is among those nine, the 23 bits themselves.
    """
    high, patterns = golay_tables()
    coded, rest = halves & 0x7FFFFF, halves >> 23
    remainder = high[coded >> 11] ^ (coded & 0x7FF)
    codewords = (coded[:, None] ^ patterns[remainder]) >> 11
    return np.hstack([codewords << 9 | rest[:, None], (coded | 1 << 23)[:, None]])


def with_keys(prints: DataFrame) -> DataFrame:
    """A row (``fingerprint``, ``key``) for each distinct key of each fingerprint."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view("u8")
            low = half_keys((values & np.uint64(0xFFFFFFFF)).astype(np.int64))
            upper = half_keys((values >> np.uint64(32)).astype(np.int64)) | 1 << 24
            keys = np.sort(np.hstack([low, upper]), axis=1)
            new = np.hstack([np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]])
            owner = np.repeat(values.view("i8"), new.sum(axis=1))
            yield pa.record_batch({"fingerprint": pa.array(owner), "key": pa.array(keys[new])})

    return prints.select("fingerprint").mapInArrow(keyed, "fingerprint long, key long")


def merge_crowds(keys: DataFrame, crowd: int) -> DataFrame:
    """Links between fingerprints in keys that more than ``crowd`` of them share.

    Two fingerprints that become equal when one bit of each is flipped differ in
    two bits at most.  Grouping by the flipped values finds such links among
    thousands of near copies without comparing them pair by pair.
    """
    crowded = keys.groupBy("key").count().where(F.col("count") > crowd).select("key").hint("rebalance")
    members = keys.join(crowded, "key", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0), *[F.lit(1 << at if at < 63 else -(1 << 63)) for at in range(64)])
    flipped = members.select("fingerprint", F.explode(flips).alias("bit"))
    meeting = flipped.groupBy(F.col("fingerprint").bitwiseXOR(F.col("bit"))).agg(
        F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    )
    return meeting.where("a != b").select("a", "b").distinct()


def link_fingerprints(prints: DataFrame, crowd: int = 500) -> DataFrame:
    """``node`` and ``component`` of all fingerprints linked to another one.

    ``prints`` has distinct values in ``fingerprint``.  Fingerprints link at
    three or fewer differing bits.  What :func:`merge_crowds` has joined already
    is not compared again: of each key, only fingerprints outside its largest
    group are held against the others.
    """
    keys = with_keys(prints).checkpoint()
    merged = connected_components(merge_crowds(keys, crowd)).withColumnRenamed("component", "joined")
    sizes = merged.groupBy(F.col("joined").alias("sized")).agg(F.count(F.lit(1)).alias("members"))
    merged = merged.join(sizes, F.col("joined") == F.col("sized")).drop("sized")
    members = keys.join(merged, F.col("fingerprint") == F.col("node"), "left").select(
        "key", "fingerprint", F.coalesce("joined", "fingerprint").alias("joined"), F.coalesce("members", F.lit(1)).alias("members")
    )
    largest = (
        members.groupBy(F.col("key").alias("of"))
        .agg(F.max_by("joined", F.struct("members", "joined")).alias("largest"), F.min("joined").alias("low"), F.max("joined").alias("high"))
        .where("low != high")
        .select("of", "largest")
        .hint("rebalance")
    )
    left = members.join(largest, F.col("key") == F.col("of")).where("joined != largest")
    left = left.select(F.col("key").alias("left_key"), F.col("fingerprint").alias("a"), F.col("joined").alias("left_joined"), "largest")
    close = (
        (F.col("left_key") == F.col("key"))
        & (F.col("left_joined") != F.col("joined"))
        & ((F.col("joined") == F.col("largest")) | (F.col("a") < F.col("fingerprint")))
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("fingerprint"))) <= MAX_BITS)
    )
    links = left.join(members, close).select("a", F.col("fingerprint").alias("b"))
    return connected_components(links.union(merged.select("node", "joined")))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable over such links, for
    each row of ``docs``.  Null and empty texts have fingerprint zero and link
    like any other.  Rows without ``doc_id`` take part but name no component.
    """
    if max_bits != MAX_BITS:
        raise ValueError(f"the keys are made for {MAX_BITS} differing bits")
    hashed = with_fingerprint(docs, words_per_shingle).checkpoint()
    first = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    linked = link_fingerprints(first)
    groups = first.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("own"), "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    names = groups.groupBy(F.col("component").alias("named")).agg(F.min("first_doc").alias("component_id"))
    named = groups.join(names, F.col("component") == F.col("named")).select("own", "component_id").hint("rebalance")
    return hashed.join(named, F.col("fingerprint") == F.col("own")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
