"""The corpus pipeline on documents made up for the test."""

import random

from corpus import documents, sentence

import corpus_pipeline


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(12)
    leak = sentence(rng, 25)
    parts = [sentence(rng, 7) for _ in range(3)]
    rows = [(at, sentence(rng, 70), "en", "a", None) for at in range(200)]
    rows += [(1000 + at, f"{sentence(rng, 50)} {leak}", "en", "a", None) for at in range(3)]
    # The middle line of this item is cut from all but one of its documents.
    rows += [(1100 + at, "\n".join([f"{sentence(rng, 50)} {parts[0]}", parts[1], f"{parts[2]} {sentence(rng, 50)}"]), "en", "a", None) for at in range(4)]
    rows += [(2000 + at, f"{sentence(rng, 30)} rudeword {sentence(rng, 30)} vileword", "en", "b", None) for at in range(60)]
    rows += [(3000 + at, rows[5][1], "en", "a", None) for at in range(1)]
    rows += [(4000 + at, text, None, None, None) for at, (_, text, *_) in enumerate(documents())]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak), (2, "\n".join(parts))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    labels = [(row[0], 1, int(row[0] >= 2000)) for row in rows if row[0] % 2 == 0 and row[0] < 3000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept & set(range(200)) == set(range(200))
    assert not kept & {*range(1000, 1003), *range(1100, 1104), *range(2000, 2060), 3000}


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    """Also where a ``doc_id`` is repeated or missing."""
    rng = random.Random(13)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (3, b), (2, b), (2, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (2, c), (None, d)], key=str)
