"""The corpus operators applied to whole tables, with production parameters.

Each function takes a session and the folder that holds the tables as
``NAME.parquet``, and returns one row per document or page (pairs for the
benchmark search), with hashes in place of long texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.bpe import encode_and_decode
from meterline.llm.decontamination import find_benchmark_items
from meterline.llm.language_id import fit_languages, predict_languages
from meterline.llm.line_dedup import drop_repeated_lines
from meterline.llm.minhash import similar_documents
from meterline.llm.simhash import near_duplicates
from meterline.llm.suffix_dedup import remove_repeated_passages
from meterline.llm.token_files import read_token_files, write_token_files
from meterline.llm.toxicity import fit_severity, score_severity
from meterline.llm.url_filters import judge_urls
from meterline.session import fresh_dir
from meterline.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# Rules on web addresses: (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document, lines dropped as repeated elsewhere, and a hash of the kept text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs, min_chars=20, min_documents=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in each document, learnt from ``labels``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    grades = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return score_severity(docs, fit_severity(docs, grades)).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document because a 100-byte passage stands earlier in the corpus."""
    removed = remove_repeated_passages(read_table(spark, folder, "documents"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with hashes of its ids and of the text decoded from them."""
    encoded = encode_and_decode(read_table(spark, folder, "documents"), tokenizer_json())
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with the changed characters."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back, and give each document's place in them."""
    out = fresh_dir(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_json(), out, end_id=0)
    return read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest ``doc_id`` among its near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"), words_per_shingle=3, max_bits=3)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingles of each document and the smallest ``doc_id`` among those at least 85 % alike."""
    return similar_documents(read_table(spark, folder, "documents"), words_per_shingle=3, min_percent=85)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on each page's address, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
