"""Near-duplicate documents by MinHash signatures and an inverted join of their coordinates.

A document is the set of its word shingles.  Two sets agree in a coordinate of
their signatures with a probability equal to their Jaccard similarity, so similar
sets agree in many coordinates.  Each coordinate with its value is a token;
documents are posted under their tokens and meet there.  Three rules keep the
lists short:

* Sets that must share ``matches`` tokens also share one of their rarest, so only
  a prefix of the tokens, rarest first, is posted.
* Lists whose documents are linked already are skipped.
* In the other lists, only documents outside the largest linked group are held
  against the rest, within the range of set sizes that can be similar enough.

Pairs that agree in enough coordinates are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.components import connected_components
from meterline.session import broadcast_if_small, shared_dir

COORDINATES = 32
SHINGLES_AT_ONCE = 1 << 14
# The largest share of similar pairs that may miss the match threshold.
MISSED = 1e-7
_random = np.random.default_rng(85)
FLIPS = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)
FACTORS = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def match_threshold(similarity: float, coordinates: int = COORDINATES, missed: float = MISSED) -> int:
    """Coordinates in which sets of this similarity agree, but for a share of ``missed`` at most."""
    below, matches = 0.0, 0
    while True:
        below += comb(coordinates, matches) * similarity**matches * (1 - similarity) ** (coordinates - matches)
        if below > missed:
            return max(matches, 1)
        matches += 1


def shingle_set(text: str | None, words_per_shingle: int = 3) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct shingles of a text.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < words_per_shingle:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    parts = []
    for low in range(0, len(words) - words_per_shingle + 1, SHINGLES_AT_ONCE):
        part = words[low : low + SHINGLES_AT_ONCE + words_per_shingle - 1]
        shingles = set(map(b" ".join, zip(*(part[at:] for at in range(words_per_shingle)))))
        parts.append(np.array(list(map(xxhash.xxh3_64_intdigest, shingles)), np.uint64))
    return np.unique(np.concatenate(parts))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash tokens of a set: its least hash in each coordinate, marked with the coordinate."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for low in range(0, len(shingles), SHINGLES_AT_ONCE):
        np.minimum(least, ((shingles[low : low + SHINGLES_AT_ONCE, None] ^ FLIPS) * FACTORS).min(axis=0), out=least)
    return (least // COORDINATES * COORDINATES + np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)


def with_signature(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (128-bit hash of the set, null if empty) and ``tokens``."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, tokens = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words_per_shingle)
                sizes.append(len(shingles))
                nodes.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                tokens.append(signature(shingles) if len(shingles) else None)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "node": pa.array(nodes, pa.binary()),
                    "tokens": pa.array(tokens, pa.list_(pa.int64())),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        signed, f"doc_id {kind}, n_shingles long, node binary, tokens array<long>"
    )


def with_shingles(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``node`` and its full set ``shingles``, for each text that has one."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                sets = [shingle_set(text.as_py(), words_per_shingle) for text in batch.column("text")[low : low + 500]]
                nodes = [xxhash.xxh3_128_digest(own.tobytes()) for own in sets]
                yield pa.record_batch(
                    {"node": pa.array(nodes, pa.binary()), "shingles": pa.array([x.view("i8") for x in sets], pa.list_(pa.int64()))}
                )

    return docs.select("text").mapInArrow(hashed, "node binary, shingles array<long>")


def post_prefixes(sets: DataFrame, matches: int) -> DataFrame:
    """A row for each of the rarest tokens of a set: ``token``, ``node``, ``n_shingles`` and ``shared``.

    ``shared`` has the tokens that other sets have too.  A set with fewer than
    ``matches`` of them is similar to no other.
    """
    tokens = sets.select("node", "n_shingles", F.explode("tokens").alias("token"))
    common = tokens.groupBy(F.col("token").alias("posted")).count().where("count > 1")
    own = tokens.join(common, F.col("token") == F.col("posted")).groupBy("node", "n_shingles")
    rarest = own.agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("shared")).where(F.size("shared") >= matches)
    prefix = F.slice("shared", 1, F.size("shared") - (matches - 1))
    return rarest.select("node", "n_shingles", F.col("shared.token").alias("shared"), F.explode(prefix["token"]).alias("token"))


def drop_unlike(posted: DataFrame, shingles: DataFrame, min_percent: int) -> DataFrame:
    """Leave out sets that can be similar to no other, and add ``alike`` to the rest.

    ``alike`` counts the shingles that other sets have too.  A set can share no
    more than these with another, which decides for most altered copies without
    comparing them.
    """
    names = [F.xxhash64("node").alias("x"), F.xxhash64("node", F.lit(1)).alias("y")]
    each = shingles.select(*names, F.explode("shingles").alias("shingle")).groupBy("shingle")
    single = each.agg(F.count(F.lit(1)).alias("holders"), F.min("x").alias("x"), F.min("y").alias("y")).where("holders = 1")
    own = single.groupBy("x", "y").agg(F.count(F.lit(1)).alias("single"))
    alike = F.col("n_shingles") - F.coalesce("single", F.lit(0))
    rated = posted.select("*", *names).join(own, ["x", "y"], "left").withColumn("alike", alike)
    return rated.where(100 * F.col("alike") >= min_percent * F.col("n_shingles")).drop("x", "y", "single")


def pair_with_hubs(posted: DataFrame) -> DataFrame:
    """Pair each set with one other: of its lists' hubs, the one that it meets most often.

    A list's hub is the set with the smallest part of its own, which is the
    likeliest to be similar to the others.
    """
    rank = F.struct((F.col("alike") / F.col("n_shingles")).alias("share"), "n_shingles", "node")
    hubs = posted.groupBy(F.col("token").alias("of")).agg(F.max(rank)["node"].alias("hub"))
    met = posted.join(hubs, F.col("token") == F.col("of")).where("node != hub").groupBy("node", "hub").count()
    return met.groupBy("node").agg(F.max(F.struct("count", "hub"))["hub"].alias("b")).withColumnRenamed("node", "a")


def pair_across_groups(
    posted: DataFrame, compared: DataFrame, groups: DataFrame, matches: int, min_percent: int
) -> DataFrame:
    """Pairs of sets that share a list and enough tokens but are not linked yet.

    ``compared`` has how much each set ``a`` shares with its hub ``b`` (``both``)
    and what it has beside it (``extra``); ``groups`` has the ``component`` of
    linked sets.  Two sets with one hub have in common what their extras share, and
    at most what both share with the hub.
    """
    similarity = min_percent / 100
    sizes = groups.groupBy(F.col("component").alias("sized")).agg(F.count(F.lit(1)).alias("members"))
    groups = groups.join(sizes, F.col("component") == F.col("sized")).select(F.col("node").alias("known"), "component", "members")
    # Similar sets lie in the same band of sizes or in neighbouring ones.
    hubs = compared.select(F.col("a").alias("near_hub"), F.col("b").alias("hub"), "both", "extra")
    grouped = posted.join(groups, F.col("node") == F.col("known"), "left").join(hubs, F.col("node") == F.col("near_hub"), "left")
    members = grouped.select(
        "token",
        "node",
        "shared",
        "n_shingles",
        F.col("alike").cast("long").alias("alike"),
        "hub",
        "both",
        "extra",
        F.floor(F.log("n_shingles") / -log(similarity)).alias("band"),
        F.coalesce("component", "node").alias("component"),
        F.coalesce("members", F.lit(1)).alias("members"),
    )
    largest = (
        members.groupBy(F.col("token").alias("of"))
        .agg(F.max(F.struct("members", "component"))["component"].alias("largest"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high")
        .select("of", "largest")
    )
    open_lists = members.join(largest, F.col("token") == F.col("of")).drop("of").checkpoint()
    outside = open_lists.where("component != largest").select(
        F.col("token").alias("of"),
        F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("near"),
        F.col("node").alias("a"),
        F.col("shared").alias("own"),
        F.col("component").alias("left"),
        F.col("n_shingles").alias("n"),
        F.col("alike").alias("ours"),
        F.col("hub").alias("our_hub"),
        F.col("both").alias("our_both"),
        F.col("extra").alias("our_extra"),
    )
    apart = F.least("our_both", "both") + F.size(F.array_intersect("our_extra", "extra"))
    most = F.when(F.col("our_hub") == F.col("hub"), apart).otherwise(F.least("ours", "alike"))
    # Tokens are in one order everywhere, so a pair meets first in the list of its rarest common token.
    common = F.array_intersect("own", "shared")
    fits = (
        (F.col("of") == F.col("token"))
        & (F.col("near") == F.col("band"))
        & (F.col("left") != F.col("component"))
        & ((F.col("component") == F.col("largest")) | (F.col("a") < F.col("node")))
        & ~F.col("our_hub").eqNullSafe(F.col("node"))
        & ~F.col("hub").eqNullSafe(F.col("a"))
        & (100 * F.least("ours", "alike") >= min_percent * F.greatest("n", "n_shingles"))
        & (100 * most >= min_percent * (F.col("n") + F.col("n_shingles") - most))
        & (F.size(common) >= matches)
        & (common[0] == F.col("token"))
    )
    return outside.join(open_lists, fits).select("a", F.col("node").alias("b"))


def compare(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Add to pairs of sets how many shingles they have in common (``both``) and together (``either``).

    ``extra`` has those of ``a`` that ``b`` lacks.
    """
    left = shingles.select(F.col("node").alias("a"), F.col("shingles").alias("ours"))
    right = shingles.select(F.col("node").alias("b"), F.col("shingles").alias("theirs"))
    both = F.size(F.array_intersect("ours", "theirs"))
    extra = F.array_except("ours", "theirs").alias("extra")
    counted = pairs.join(left, "a").join(right, "b").select("a", "b", both.alias("both"), F.size("theirs").alias("rest"), extra)
    return counted.select("a", "b", "both", (F.col("rest") + F.size("extra")).alias("either"), "extra")


def similar_documents(docs: DataFrame, words_per_shingle: int = 3, min_percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``min_percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reachable over such links) and ``kept`` (whether that is the row's own) for
    each row of ``docs``.  Null texts and texts without words have no shingles
    and link with nothing.  Rows that share a ``doc_id`` are judged each on its
    own text.  Rows without ``doc_id`` link with nothing, have no component and
    are kept.
    """
    shared_dir(docs.sparkSession)
    matches = match_threshold(min_percent / 100)
    signed = with_signature(docs, words_per_shingle).checkpoint()
    sets = signed.where("node is not null and doc_id is not null").groupBy("node")
    sets = sets.agg(F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"))
    posted = post_prefixes(sets, matches).checkpoint()

    firsts = signed.groupBy(F.col("node").alias("own")).agg(F.min("doc_id").alias("first_doc")).where("own is not null")
    searched = posted.select("node").distinct().join(firsts, F.col("node") == F.col("own")).select(F.col("first_doc").alias("searched"))
    searched = searched.distinct().checkpoint()
    texts = docs.join(broadcast_if_small(searched, 16 * searched.count()), F.col("doc_id") == F.col("searched"), "left_semi")
    shingles = with_shingles(texts, words_per_shingle).dropDuplicates(["node"]).checkpoint()

    posted = drop_unlike(posted, shingles, min_percent).checkpoint()
    similar = F.col("both") * 100 >= min_percent * F.col("either")
    compared = compare(pair_with_hubs(posted), shingles).checkpoint()
    links = compared.where(similar).select("a", "b")
    rest = pair_across_groups(posted, compared, connected_components(links), matches, min_percent)
    linked = connected_components(links.union(compare(rest, shingles).where(similar).select("a", "b")))

    groups = firsts.join(linked, F.col("own") == F.col("node"), "left").select(
        "own", "first_doc", F.coalesce("component", "own").alias("component")
    )
    names = groups.groupBy(F.col("component").alias("named")).agg(F.min("first_doc").alias("component_id"))
    named = groups.join(names, F.col("component") == F.col("named")).select("own", "component_id").hint("rebalance")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.join(named, F.col("node") == F.col("own"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
