"""Toxicity and language models on texts made up for the test."""

import random

from corpus import SCHEMA, documents, sentence

from meterline.llm import language_id
from meterline.llm.language_id import fit_languages, predict_languages
from meterline.llm.toxicity import SeverityModel, fit_severity, score_severity

WORDS = {
    "en": "the and of with this that from have there which when people water",
    "de": "der die und mit diese nicht auch wenn ist ein eine wasser leute",
    "fr": "le la les et avec cette dans pour quand est une eau gens",
    "es": "el los las y con esta para cuando es una agua gente porque",
}


def test_severity_grades_follow_the_words(spark):
    """Grades 0 to 3 from invented marker words, with one label in twenty wrong."""
    rng = random.Random(2)
    rows = []
    for at in range(900):
        grade = rng.choice([0, 0, 0, 1, 2, 3])
        words = sentence(rng, rng.randint(5, 80)).split() + ["rudeword"] * min(grade, 1) + ["vileword"] * (grade > 1)
        words += ["worstword"] * (grade > 2)
        rng.shuffle(words)
        rows.append((at, " ".join(words), grade, 0 if rng.random() < 0.05 else grade))
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    grades = spark.createDataFrame([(row[0], row[3]) for row in rows if row[0] % 3], "doc_id long, grade int")
    scored = {r.doc_id: r for r in score_severity(docs, fit_severity(docs, grades)).collect()}
    held_out = [row for row in rows if row[0] % 3 == 0]
    assert sum(scored[at].grade == grade for at, _, grade, _ in held_out) > 0.95 * len(held_out)
    assert all(scored[at].toxic == (grade > 0) for at, _, grade, _ in held_out)
    means = [[scored[at].severity for at, _, own, _ in held_out if own == grade] for grade in range(4)]
    assert all(sum(a) / len(a) < sum(b) / len(b) for a, b in zip(means, means[1:]))


def test_severity_of_inflected_words(spark):
    """An invented stem that toxic texts hold with many endings, each of them rare."""
    rng = random.Random(6)
    endings = [a + b + c for a in "aeiou" for b in "nrst" for c in "aeiou"]
    rows = []
    for at in range(1200):
        toxic = at % 4 == 0
        words = sentence(rng, rng.randint(20, 80)).split() + ["vilest" + end for end in rng.sample(endings, 6 if toxic else at % 2)]
        rows.append((at, " ".join(rng.sample(words, len(words))), int(toxic)))
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    grades = spark.createDataFrame([(at, toxic) for at, _, toxic in rows if at % 3], "doc_id long, grade int")
    toxic = {r.doc_id: r.toxic for r in score_severity(docs, fit_severity(docs, grades)).collect()}
    held_out = [(at, grade) for at, _, grade in rows if at % 3 == 0]
    assert sum(toxic[at] == grade for at, grade in held_out) > 0.97 * len(held_out)


def test_severity_without_labels_or_texts(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    none = spark.createDataFrame([(None, 1), (1, None), (2, 0)], "doc_id long, grade int")
    model = fit_severity(docs, none)
    assert isinstance(model, SeverityModel)
    assert {(r.severity, r.toxic) for r in score_severity(docs, model).collect()} == {(0.0, False)}
    assert score_severity(docs.limit(0), model).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [
        (at, " ".join(rng.choices(WORDS[lang].split(), k=rng.randint(6, 60))), lang)
        for at, lang in enumerate(rng.choices(list(WORDS), k=600))
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id % 4 != 2"))
    got = {r.doc_id: r for r in predict_languages(docs.drop("lang"), model).collect()}
    held_out = [row for row in rows if row[0] % 4 == 2]
    assert sum(got[at].lang_pred == lang for at, _, lang in held_out) > 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in got.values())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 #?"), (None, "the people")], "doc_id long, text string")
    assert [r.lang_pred for r in predict_languages(odd, model).collect()] == ["und", "und", "und", "en"]


def test_every_language_is_learnt(spark, monkeypatch):
    """More languages than a hundred, in few families to keep the number of pairs small."""
    rng = random.Random(5)
    names = [f"l{at}" for at in range(130)]
    monkeypatch.setattr(language_id, "FAMILY_OF", {name: f"family{at % 13}" for at, name in enumerate(names)})
    rows = [(at, sentence(rng, 9), name) for at, name in enumerate(names * 2)] + [(900 + at, "12 #?", "l0") for at in range(40)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_rows=100)
    assert sorted(name for vote in model.languages.values() for name in vote.classes) == sorted(names)


def test_languages_without_labels(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    model = fit_languages(docs.where("lang is null"))
    assert {r.lang_pred for r in predict_languages(docs, model).collect()} == {"und"}
