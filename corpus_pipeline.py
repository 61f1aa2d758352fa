"""From raw documents to token ids: the corpus operators in a row.

Each stage takes what the stage before kept and returns rows with the columns of
``documents``; the last one returns token ids.  Between stages the rows are
written as Parquet to the shared folder, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.bpe import encode_and_decode
from meterline.llm.decontamination import drop_contaminated
from meterline.llm.line_dedup import drop_repeated_lines
from meterline.llm.queries import tokenizer_json
from meterline.llm.simhash import near_duplicates
from meterline.llm.toxicity import fit_severity, score_severity
from meterline.session import fresh_dir
from meterline.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likelier clean than toxic, by a model of the labelled ones."""
    grades = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return score_severity(docs, fit_severity(docs, grades)).where(~F.col("toxic")).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that three or more documents hold from all but one of them."""
    kept = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text.  Different texts under one
    ``doc_id`` are judged each on its own, a row that occurs several times stays
    once, and rows without ``doc_id`` stay only if no row of their group has one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("body"))
    rows = docs.withColumn("__row", row)
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), words_per_shingle=3, max_bits=3)
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("__row")).distinct()
    return rows.join(others, "__row", "left_anti").dropDuplicates(["__row"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``, or held one before shared lines were cut."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), read_table(spark, sf_dir, "documents"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and a hash of the text that they decode to."""
    encoded = encode_and_decode(docs, tokenizer_json())
    return encoded.select("doc_id", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, writing and reading its result in between."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
