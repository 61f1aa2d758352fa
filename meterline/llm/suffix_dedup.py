"""Remove passages that occur earlier in the corpus, found with suffix arrays.

A passage is a string of ``length`` bytes.  Every such window is assigned to its
anchor, the gram with the least hash inside it, so that equal windows meet under
equal anchors wherever they stand.  Neighbouring windows with one anchor form a
segment.  Only hashes of segments are shuffled for the whole corpus; where an
anchor has different segments, their bytes are put into shards, and the suffix
array of a shard shows which of their windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.frames import text_or_empty
from meterline.llm.suffix_array import permuted_common_prefixes, suffix_array
from meterline.session import fresh_dir

LENGTH = 100
GRAM = 40
# Windows of a text looked at together; anchor positions must fit in PLACE_BITS.
WINDOWS_AT_ONCE = 1 << 19
PLACE_BITS = np.uint64(20)
SHARD_BYTES = 4_000_000
# A segment's place in its document: 15 bits of the text's hash, which tell apart
# different texts under one doc_id, the first byte, and the number of windows.
START_SHIFT, BODY_SHIFT = 7, 47
# How a missing doc_id is ordered: before all others.
NO_ID = -(2**63)
SEGMENT_COLUMNS = ["anchor", "content", "doc", "place", "copied"]
FOUND_COLUMNS = ["anchor", "doc", "place"]


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes from each position, by doubling spans."""
    parts, factor, span = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    hashes, done, rest = None, 0, gram
    while rest:
        if rest & 1:
            if hashes is None:
                hashes = parts
            else:
                size = len(data) - done - span + 1
                hashes = hashes[:size] * np.uint64(factor) + parts[done : done + size]
            done += span
        rest >>= 1
        if rest:
            parts = parts[:-span] * np.uint64(factor) + parts[span:]
            factor, span = factor * factor % 2**64, 2 * span
    for _ in range(2):
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def sliding_least(values: np.ndarray, count: int) -> np.ndarray:
    """The least of each ``count`` neighbouring values."""
    span = 1
    while 2 * span <= count:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = count - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(data: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, first byte and number of windows of each segment of a text."""
    found = []
    for low in range(0, len(data) - length + 1, WINDOWS_AT_ONCE):
        part = np.frombuffer(data, np.uint8, min(len(data) - low, WINDOWS_AT_ONCE + length - 1), low)
        hashes = gram_hashes(part, gram)
        ranked = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
        place = sliding_least(ranked, length - gram + 1) & np.uint64((1 << int(PLACE_BITS)) - 1)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        windows = np.diff(first, append=len(place))
        found.append((hashes[place[first]], first + low, windows))
    if not found:
        return np.empty(0, "u8"), np.empty(0, "u8"), np.empty(0, "i8"), np.empty(0, "i8")
    anchor, start, windows = (np.concatenate(own) for own in zip(*found))
    ends = start + windows + length - 1
    content = [xxhash.xxh3_64_intdigest(data[low:high]) for low, high in zip(start.tolist(), ends.tolist())]
    return anchor, np.array(content, "u8"), start, windows


def body_bits(text: str | Column = "text") -> Column:
    """15 bits of hash that tell apart different texts under one ``doc_id``."""
    return F.xxhash64(text_or_empty(text)).bitwiseAND(0x7FFF)


class Segments:
    """Rows of segments in ascending order of anchor, content, document and place."""

    def __init__(self, anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray):
        self.columns = (anchor, content, doc, place)
        self.new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        self.new_content = self.new_anchor | np.append(True, content[1:] != content[:-1])
        # The first segment with a content, and whether others stand elsewhere.  A
        # row that the table holds twice is one document, not a copy of itself.
        first = np.flatnonzero(self.new_content)[np.cumsum(self.new_content) - 1]
        self.copied = (doc != doc[first]) | (place != place[first])

    def compared(self) -> np.ndarray:
        """The first segments of anchors that have different contents."""
        anchor_of = np.cumsum(self.new_anchor) - 1
        return self.new_content & (np.bincount(anchor_of, self.new_content)[anchor_of] > 1)


def find_segments(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """All segments of ``texts``; ``copied`` is true for those found earlier in the same batch."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            docs = batch.column("doc_id").fill_null(NO_ID).to_pylist()
            for doc, text, body in zip(docs, batch.column("text"), batch.column("body").to_pylist()):
                anchor, content, start, windows = segments((text.as_py() or "").encode(), length, gram)
                place = body << BODY_SHIFT | start << START_SHIFT | windows
                found.append((anchor.view("i8"), content.view("i8"), np.full(len(place), doc), place))
            if not found or not sum(len(own[0]) for own in found):
                continue
            columns = [np.concatenate(own) for own in zip(*found)]
            order = np.lexsort(columns[::-1])
            rows = Segments(*(column[order] for column in columns))
            yield pa.record_batch([pa.array(column) for column in (*rows.columns, rows.copied)], SEGMENT_COLUMNS)

    return texts.mapInArrow(find, "anchor long, content long, doc long, place long, copied boolean")


def resolve_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted segments: copies (without anchor), and those to compare (with it).

    The first segment of the last content is carried into the next batch, so an
    anchor or a content of any number of rows takes no memory.
    """
    carried, carried_out = None, False
    for batch in batches:
        columns = [batch.column(at).to_numpy(zero_copy_only=False) for at in range(5)]
        known = columns.pop()
        doc, place = columns[2][known], columns[3][known]
        yield pa.record_batch([pa.nulls(len(doc), pa.int64()), pa.array(doc), pa.array(place)], FOUND_COLUMNS)
        columns = [column[~known] for column in columns]
        if not len(columns[0]):
            continue
        if carried is not None:
            columns = [np.append(value, column) for value, column in zip(carried, columns)]
        rows = Segments(*columns)
        compared = rows.compared()
        last = np.flatnonzero(rows.new_content)[-1]
        out = compared[last] or (carried_out and not last)
        if carried_out:
            compared[0] = False
        carried, carried_out = [column[last] for column in columns], out
        anchor, _, doc, place = columns
        use = rows.copied | compared
        anchors = pa.array(anchor[use], mask=rows.copied[use])
        yield pa.record_batch([anchors, pa.array(doc[use]), pa.array(place[use])], FOUND_COLUMNS)


def repeated_windows(rows: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of the runs of windows, in segments of a shard, that another one has earlier."""
    doc = np.array([row[0] for row in rows])
    place = np.array([row[1] for row in rows])
    sizes = np.array([len(row[2]) + 1 for row in rows])
    # Bytes count from 2; each segment is closed by 1 and the shard by 0.
    joined = np.frombuffer(b"\0".join(row[2] for row in rows) + b"\0", np.uint8).astype(np.int16) + 2
    joined[np.cumsum(sizes) - 1] = 1
    text = np.append(joined, 0)
    array = suffix_array(text)
    shared = permuted_common_prefixes(text, array, 2 * length)

    owner = np.repeat(np.arange(len(rows)), sizes)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.append(offset + length < sizes[owner], False)
    order_of = np.unique(np.stack([doc, place >> BODY_SHIFT], axis=1), axis=0, return_inverse=True)[1].ravel()
    start = (place >> START_SHIFT) & ((1 << BODY_SHIFT - START_SHIFT) - 1)
    position = order_of[owner] << BODY_SHIFT - START_SHIFT | start[owner] + offset

    alike = np.cumsum(shared[array] < length)
    alike, windows = alike[whole[array]], array[whole[array]]
    first = np.flatnonzero(np.append(True, alike[1:] != alike[:-1]))
    earliest = np.minimum.reduceat(position[windows], first)
    repeated = np.zeros(len(text) + 1, dtype=np.int8)
    repeated[windows] = position[windows] > np.repeat(earliest, np.diff(first, append=len(windows)))
    edges = np.diff(repeated, prepend=0)
    low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    of = owner[low]
    return doc[of], place[of] >> BODY_SHIFT << BODY_SHIFT | (start[of] + offset[low]) << START_SHIFT | high - low


def split_place(place: int) -> tuple[int, int]:
    """First byte and number of windows of a place."""
    return (place >> START_SHIFT) & ((1 << BODY_SHIFT - START_SHIFT) - 1), place & ((1 << START_SHIFT) - 1)


def compare_segments(texts: DataFrame, compared: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """``doc`` and ``place`` of repeated runs of windows among segments with a common anchor."""
    wanted = compared.groupBy("doc", F.shiftright("place", BODY_SHIFT).alias("of_body")).agg(
        F.collect_list(F.struct("anchor", "place")).alias("segments")
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, own in zip(*(batch.column(at) for at in range(3))):
                data, rows = text.as_py().encode(), own.as_py()
                spans = [split_place(row["place"]) for row in rows]
                yield pa.record_batch(
                    {
                        "anchor": pa.array([row["anchor"] for row in rows], pa.int64()),
                        "doc": pa.array([doc.as_py()] * len(rows), pa.int64()),
                        "place": pa.array([row["place"] for row in rows], pa.int64()),
                        "data": pa.array([data[low : low + count + length - 1] for low, count in spans], pa.binary()),
                    }
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[tuple[int, int, bytes]] = []
        size, last = 0, None
        for batch in batches:
            for anchor, *row in zip(*(batch.column(at).to_pylist() for at in range(4))):
                if size > shard_bytes and anchor != last:
                    yield pa.record_batch([*map(pa.array, repeated_windows(shard, length))], ["doc", "place"])
                    shard, size = [], 0
                shard.append(row)
                size, last = size + len(row[2]), anchor
        if shard:
            yield pa.record_batch([*map(pa.array, repeated_windows(shard, length))], ["doc", "place"])

    same = texts["doc_key"].eqNullSafe(wanted["doc"]) & texts["body"].eqNullSafe(wanted["of_body"])
    cut = texts.join(wanted, same).select("doc", "text", "segments")
    return (
        cut.mapInArrow(fetch, "anchor long, doc long, place long, data binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "doc long, place long")
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = LENGTH, gram: int = GRAM, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Texts are UTF-8 bytes in the order of ``doc_id``; a string counts as earlier
    if it starts in a smaller ``doc_id`` or further ahead in the same text.
    Strings never cross texts, may overlap, and are judged on the input.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (the other bytes, which may split a character), one row
    per row of ``docs``.  ``doc_id`` is an integer; a missing one comes first.  A
    null text counts as empty.  Rows that are equal count as one document and
    give equal results; different texts under one ``doc_id`` are documents of
    their own, in an order of their hashes.
    """
    if not 1 <= length - gram < 1 << START_SHIFT:
        raise ValueError(f"gram must be up to {(1 << START_SHIFT) - 1} bytes shorter than length")
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_key"), text_or_empty().alias("text"), body_bits().alias("body")
    )
    folder = fresh_dir(spark, "segments")
    # Copies that a batch already knows go anywhere; only the rest must meet by anchor.
    meeting = F.when(F.col("copied"), F.xxhash64("doc", "place")).otherwise(F.col("anchor"))
    (
        find_segments(texts.select(F.col("doc_key").alias("doc_id"), "text", "body"), length, gram)
        .repartition(meeting)
        .sortWithinPartitions("anchor", "content", "doc", "place")
        .mapInArrow(resolve_segments, "anchor long, doc long, place long")
        .write.parquet(folder)
    )
    found = spark.read.schema("anchor long, doc long, place long").parquet(folder)
    copies = found.where("anchor is null").select("doc", "place")
    repeats = compare_segments(texts, found.where("anchor is not null"), length, shard_bytes)
    removed = copies.union(repeats).groupBy("doc", F.shiftright("place", BODY_SHIFT).alias("of_body"))
    removed = removed.agg(F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("text"), batch.column("places")):
                data = text.as_py().encode()
                edges = np.zeros(len(data) + 1, dtype=np.int32)
                for low, windows in map(split_place, places.as_py() or ()):
                    edges[low] += 1
                    edges[low + windows + length - 1] -= 1
                gone = np.cumsum(edges) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
                kept = np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes() if spans else data
                rows.append((len(data), len(data) - len(kept), spans, kept))
            sizes, removed_bytes, spans, kept = zip(*rows) if rows else ((),) * 4
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_bytes": pa.array(sizes, pa.int64()),
                    "n_removed": pa.array(removed_bytes, pa.int64()),
                    "n_spans": pa.array(spans, pa.int64()),
                    "kept": pa.array(kept, pa.binary()),
                }
            )

    same = texts["doc_key"].eqNullSafe(removed["doc"]) & texts["body"].eqNullSafe(removed["of_body"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(removed, same, "left")
        .select("doc_id", "text", "places")
        .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    )
