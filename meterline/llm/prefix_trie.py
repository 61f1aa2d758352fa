"""The trie of shared conversation prefixes, with sums over every subtree.

Conversations that begin with the same turns share the nodes of those turns, so a
model needs to read a shared prefix only once.  A node is named by a hash of the
turns that lead to it.  Turns are sorted into ranges of conversations; the hash of
a conversation that goes on in the next range is carried over, so that no
conversation has to fit into one task.

Sums over subtrees are rolled up in bands of a fixed number of levels.  Within its
band, each node adds its own values to its ancestors.  The nodes at the top of the
bands form a smaller trie, which is rolled up in the same way; its finished totals
are then added to their ancestors in the band above.  A node is thus repeated at
most once for each level of a band, and the number of rounds grows with the
logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.frames import text_or_empty
from meterline.session import shared_dir

BAND = 8
NODE = ("x", "y")
SUMS = ("n_leaves", "saved_tokens")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def hash_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Turns in order, as ``conv_id``, ``n_bytes`` of the text and the hash ``x``, ``y`` of role and text.

    Every conversation begins with a row of its own, whose hash is null.
    """
    opening = conversations.select("conv_id", F.lit(False).alias("is_turn"), *(F.lit(None).alias(x) for x in ("turn", "role", "text")))
    own = turns.select("conv_id", F.lit(True).alias("is_turn"), "turn", *(text_or_empty(x).alias(x) for x in ("role", "text")))
    rows = opening.distinct().union(own).where("conv_id is not null")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints = [], []
            for is_turn, role, text in zip(*(batch.column(name).to_pylist() for name in ("is_turn", "role", "text"))):
                body = (text or "").encode()
                sizes.append(len(body))
                prints.append(xxhash.xxh3_128_intdigest(f"{len(role)} {role}".encode() + body) if is_turn else 0)
            halves = np.array([(value >> 64, value & (1 << 64) - 1) for value in prints], np.uint64).reshape(-1, 2).view(np.int64)
            is_turn = batch.column("is_turn").to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "conv_id": batch.column("conv_id"),
                    "n_bytes": pa.array(sizes, pa.int64()),
                    "x": pa.array(halves[:, 0], mask=~is_turn),
                    "y": pa.array(halves[:, 1], mask=~is_turn),
                }
            )

    ordered = rows.repartitionByRange("conv_id", "is_turn", "turn").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
    return ordered.mapInArrow(hashed, "conv_id long, n_bytes long, x long, y long")


def find_seams(hashed: DataFrame) -> dict[int, tuple[int, int | None]]:
    """By partition: how many rows of its first conversation lie in partitions before, and the next conversation.

    One row for each partition is sent to the driver.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convs = np.concatenate([batch.column("conv_id").to_numpy() for batch in batches] or [np.zeros(0, np.int64)])
        if len(convs):
            last = int((convs == convs[-1]).sum())
            yield pa.RecordBatch.from_pylist(
                [{"part": TaskContext.get().partitionId(), "first": int(convs[0]), "last": int(convs[-1]), "n": last}]
            )

    parts = sorted(hashed.select("conv_id").mapInArrow(summed, "part long, first long, last long, n long").collect())
    seams, open_conv, rows = {}, None, 0
    for at, (part, first, last, n) in enumerate(parts):
        before = rows if first == open_conv else 0
        seams[part] = before, parts[at + 1]["first"] if at + 1 < len(parts) else None
        open_conv, rows = last, n + (before if first == last else 0)
    return seams


def mix(values: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Hashes of turns at their depth, so that a path's hash depends on the order of its turns."""
    with np.errstate(over="ignore"):
        mixed = (values ^ (depth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def walk_paths(hashed: DataFrame) -> DataFrame:
    """The nodes on the path of each conversation, from the root on.

    Returns ``conv_id``, ``depth``, the node (``x``, ``y``), its parent (``px``,
    ``py``), ``n_bytes`` of its last text, and ``ends`` where the conversation does.
    """
    seams = find_seams(hashed)

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), hashed_schema)
        if not len(rows):
            return
        part = TaskContext.get().partitionId()
        before, following = seams[part]
        convs = rows["conv_id"].to_numpy()
        new = np.concatenate([[True], convs[1:] != convs[:-1]])
        start = np.maximum.accumulate(np.where(new, np.arange(len(convs)), 0))
        depth = np.arange(len(convs)) - start + np.where(start == 0, before, 0)
        columns = {"part": np.full(len(convs), part), "conv_id": convs, "depth": depth, "carried": (start == 0) & (before > 0)}
        for name, parent in (("x", "px"), ("y", "py")):
            values = mix(rows[name].fill_null(0).to_numpy().view(np.uint64), depth) * (depth > 0)
            path = np.bitwise_xor.accumulate(values)
            above = path ^ values
            columns[name], columns[parent] = (path ^ above[start]).view(np.int64), (above ^ above[start]).view(np.int64)
        columns["n_bytes"] = rows["n_bytes"].to_numpy()
        columns["ends"] = np.concatenate([new[1:], [convs[-1] != following]])
        yield pa.record_batch({name: pa.array(value) for name, value in columns.items()})

    hashed_schema = pa.schema([(name, pa.int64()) for name in ("conv_id", "n_bytes", "x", "y")])
    kinds = "part long, conv_id long, depth long, carried boolean, x long, px long, y long, py long, n_bytes long, ends boolean"
    paths = hashed.mapInArrow(walked, kinds).checkpoint()
    return carry_hashes(paths, [part for part, (before, _) in seams.items() if before])


def carry_hashes(paths: DataFrame, carried: list[int]) -> DataFrame:
    """Complete the hashes of conversations that began in an earlier partition.

    ``carried`` lists the partitions that begin amid a conversation.  What each
    partition adds to it is one row, so the carried hashes are a small table.
    """
    if not carried:
        return paths.drop("part", "carried")
    at_end = F.max_by(F.struct("conv_id", "carried", "x", "y"), F.struct("conv_id", "depth"))
    ends = {row["part"]: row["end"] for row in paths.groupBy("part").agg(at_end.alias("end")).collect()}
    rows, x, y = [], 0, 0
    for part in range(max(ends) + 1):
        if part in carried:
            rows.append((part, x, y))
        if part in ends:
            goes_on = part in carried and ends[part]["carried"]
            x, y = (ends[part]["x"] ^ (x if goes_on else 0), ends[part]["y"] ^ (y if goes_on else 0))
    seams = F.broadcast(paths.sparkSession.createDataFrame(rows, "seam long, cx long, cy long"))
    joined = paths.join(seams, (F.col("part") == F.col("seam")) & F.col("carried"), "left")
    for name in ("x", "y", "px", "py"):
        joined = joined.withColumn(name, F.col(name).bitwiseXOR(F.coalesce(f"c{name[-1]}", F.lit(0))))
    return joined.drop("part", "carried", "seam", "cx", "cy")


def spread(nodes: DataFrame, paths: DataFrame, band: int) -> DataFrame:
    """The sums of each node, repeated for its ancestors down to the top of the band above it."""
    own = nodes.select(F.col("conv_id").alias("of"), F.col("step").alias("at"), *SUMS)
    in_band = (F.col("of") == F.col("conv_id")) & (F.floor((F.col("at") - 1) / band) == F.floor(F.col("step") / band))
    above = own.join(paths, in_band & (F.col("step") < F.col("at")))
    return above.select(*NODE, F.lit(None).cast("long").alias("conv_id"), F.lit(None).cast("long").alias("step"), *SUMS)


def add_up(nodes: DataFrame) -> DataFrame:
    """One row for each node, with all that was spread to it."""
    known = [F.max(name).alias(name) for name in ("conv_id", "step")]
    return nodes.groupBy(*NODE).agg(*known, *(F.sum(name).alias(name) for name in SUMS))


def roll_up(nodes: DataFrame, paths: DataFrame, deepest: int, band: int = BAND) -> DataFrame:
    """Sums over the subtree of every node, its own values included.

    ``nodes`` has the node, its smallest member ``conv_id``, its ``step`` from the
    root and the values of ``SUMS``; ``paths`` has the nodes on the way of every
    ``conv_id``; ``deepest`` is the largest step.
    """
    columns = [*NODE, "conv_id", "step", *SUMS]
    top = F.col("step") % band == 0
    local = add_up(nodes.select(columns).union(spread(nodes.where(~top), paths, band)))
    if deepest < band:
        return local
    local = local.checkpoint()
    upper = [frame.where(top).withColumn("step", F.floor(F.col("step") / band)) for frame in (local, paths)]
    totals = roll_up(*upper, deepest // band, band).withColumn("step", F.col("step") * band).checkpoint()
    lower = spread(totals.where("step > 0"), paths.where(~top), band)
    return add_up(local.where(~top).union(lower)).union(totals.select(columns))


def hash_ends(paths: DataFrame) -> DataFrame:
    """``ends_sha256`` of the conversations that end in a node, listed in ascending order.

    Each partition lists its own conversations of a node; the lists are then hashed
    one after the other, without joining them in memory.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists: dict[tuple, list[int]] = {}
            for x, y, conv in zip(*(batch.column(name).to_pylist() for name in (*NODE, "conv_id"))):
                lists.setdefault((x, y), []).append(conv)
            rows = [{"x": x, "y": y, "first": own[0], "ids": ",".join(map(str, own))} for (x, y), own in lists.items()]
            yield pa.RecordBatch.from_pylist(rows, list_schema)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch.column(name).to_pylist() for name in (*NODE, "ids"))):
                if node == (x, y):
                    digest.update(b",")
                else:
                    if node:
                        done.append({"ex": node[0], "ey": node[1], "ends_sha256": digest.hexdigest()})
                    node, digest = (x, y), hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pylist(done, digest_schema)
        if node:
            yield pa.RecordBatch.from_pylist([{"ex": node[0], "ey": node[1], "ends_sha256": digest.hexdigest()}], digest_schema)

    long, text = pa.int64(), pa.string()
    list_schema = pa.schema([("x", long), ("y", long), ("first", long), ("ids", text)])
    digest_schema = pa.schema([("ex", long), ("ey", long), ("ends_sha256", text)])
    lists = paths.where("ends").select(*NODE, "conv_id").mapInArrow(listed, "x long, y long, first long, ids string")
    ordered = lists.repartition(*NODE).sortWithinPartitions(*NODE, "first")
    return ordered.mapInArrow(digested, "ex long, ey long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (the root) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may list further conversations, which have no turns.  Turns are ordered by
    ``turn``, null first, then by role and text; a repeated row is a turn of its
    own.  A null role or text counts as empty.  Rows without ``conv_id`` are left
    out.  Without conversations there are no nodes.

    Returns ``conv_id`` (the smallest conversation that begins with the sequence),
    ``depth``, ``parent_conv_id`` (that of the sequence without its last turn),
    ``n_convs``, ``n_children``, ``n_leaves`` (sequences in the subtree that none
    continues), ``saved_tokens`` (UTF-8 bytes of text in the subtree that repeat an
    earlier conversation's) and ``ends_sha256`` (of the conversations that end
    there, ascending, with commas).
    """
    shared_dir(turns.sparkSession)
    ids = [frame.select("conv_id") for frame in (turns, conversations) if frame is not None]
    hashed = hash_turns(turns, reduce(DataFrame.union, ids)).checkpoint()
    paths = walk_paths(hashed)
    counts = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.col("ends").cast("long")).alias("n_ends"),
        *(F.max(name).alias(name) for name in ("depth", "px", "py", "n_bytes")),
    )
    nodes = counts.checkpoint()
    own = nodes.select(
        *NODE,
        "conv_id",
        F.col("depth").alias("step"),
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = roll_up(own, paths.select("conv_id", F.col("depth").alias("step"), *NODE), deepest, band)

    at = (F.col("x") == F.col("kx")) & (F.col("y") == F.col("ky"))
    children = nodes.where("depth > 0").groupBy(F.col("px").alias("kx"), F.col("py").alias("ky")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("conv_id").alias("parent_conv_id"))
    sums = totals.select(F.col("x").alias("sx"), F.col("y").alias("sy"), *SUMS)
    return (
        nodes.join(children, at, "left")
        .join(sums, (F.col("x") == F.col("sx")) & (F.col("y") == F.col("sy")))
        .join(hash_ends(paths), (F.col("x") == F.col("ex")) & (F.col("y") == F.col("ey")), "left")
        .join(parents, (F.col("px") == F.col("ox")) & (F.col("py") == F.col("oy")) & (F.col("depth") > 0), "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            *SUMS,
            F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
        )
    )
