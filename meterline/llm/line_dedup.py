"""Drop lines that many documents share, keeping one copy of each.

Lines are exploded with their position, normalised and hashed; the documents
holding each hash are counted, and the surviving lines of a document are put
together again by position.  Everything runs on built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.frames import ASCII_SPACE, ascii_lower, join_by_id, text_or_empty


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


def key_hash(key: Column) -> Column:
    """128 bits of hash as a pair of longs, so that different lines never meet in practice."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def keyed_lines(docs: DataFrame, min_chars: int, *columns: Column) -> DataFrame:
    """One row per line whose key has ``min_chars`` code points or more.

    Returns ``columns``, the position ``at``, ``line_chars`` (code points
    without white space) and ``line_hash``.
    """
    lines = docs.select(*columns, F.posexplode(F.split(text_or_empty(), "\n", -1)).alias("at", "line"))
    return (
        lines.withColumn("line", line_key(F.col("line")))
        .where(F.length("line") >= min_chars)
        .withColumn("line_chars", F.length(F.translate("line", ASCII_SPACE, "")))
        .withColumn("line_hash", key_hash(F.col("line")))
        .drop("line")
    )


def without_positions(lines: Column, dropped: Column) -> Column:
    """The array ``lines`` without the zero-based, ascending positions ``dropped``.

    The kept runs between dropped positions are sliced out, so the work stays
    linear in the number of lines.
    """
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    starts = F.slice(edges, 1, F.size(edges) - 1)
    runs = F.zip_with(
        starts,
        F.slice(edges, 2, F.size(edges) - 1),
        lambda low, high: F.struct((low + 2).alias("first"), (high - low - 1).alias("count")),
    )
    return F.flatten(F.transform(runs, lambda run: F.slice(lines, run["first"], run["count"])))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop lines found in ``min_documents`` or more documents, except from the largest ``doc_id``.

    Lines are compared by :func:`line_key`; keys under ``min_chars`` code points
    always stay.  Returns the rows of ``docs`` with ``text`` cut to the kept
    lines, plus ``n_lines`` (before) and ``n_dropped``; these two replace
    columns of the same name.

    A null or empty text is one empty line and comes back as the empty text.
    Rows that share a ``doc_id`` count as one document, and each row keeps or
    loses its own lines.  Rows without ``doc_id`` count as one document that
    ranks below all others.
    """
    doc, body = F.col("doc_id").alias("line_doc"), F.xxhash64("text").alias("line_body")
    lines = keyed_lines(docs, min_chars, doc, body)
    holders = lines.select("line_hash", "line_doc").distinct()
    repeated = (
        holders.groupBy("line_hash")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("line_doc").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select(F.col("line_hash").alias("repeated_hash"), "keeper")
        # Dealt anew, so that the join below shuffles both sides and adaptive
        # execution can split a line that a large share of all documents hold.
        .hint("rebalance")
    )
    dropped = (
        lines.join(repeated, lines["line_hash"] == repeated["repeated_hash"])
        .where(~F.col("line_doc").eqNullSafe(F.col("keeper")))
        .groupBy("line_doc", "line_body")
        .agg(F.sort_array(F.collect_set("at")).alias("__dropped_lines"))
    )
    marked = join_by_id(
        docs.withColumn("__text_body", F.xxhash64("text")),
        dropped,
        {"doc_id": "line_doc", "__text_body": "line_body"},
        "left",
    )
    lines_of = F.split(text_or_empty(), "\n", -1)
    kept = F.when(F.col("__dropped_lines").isNull(), text_or_empty()).otherwise(
        F.array_join(without_positions(F.col("__text_lines"), F.col("__dropped_lines")), "\n")
    )
    return (
        marked.withColumn("__text_lines", lines_of)
        .withColumn("n_lines", F.size("__text_lines").cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("__dropped_lines"), F.lit(0)).cast("long"))
        .withColumn("text", kept)
        .drop("__text_body", "__text_lines", "__dropped_lines")
    )
