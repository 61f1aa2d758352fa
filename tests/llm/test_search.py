"""Benchmark search and URL rules against plain Python."""

import random

from corpus import SCHEMA, documents, sentence

from meterline.llm.decontamination import ApproximateFinder, drop_contaminated, find_benchmark_items, normal_text
from meterline.llm.url_filters import judge_urls


def least_distance(item, text):
    """Edit distance of ``item`` to the nearest part of ``text``, cell by cell."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for character in text:
        new = [0]
        for at, own in enumerate(item):
            new.append(min(row[at] + (own != character), row[at + 1] + 1, new[at] + 1))
        row = new
        best = min(best, row[-1])
    return best


def changed(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1 :]
    return text


def test_every_item_within_its_budget_is_found():
    rng = random.Random(3)
    items = tuple((at, normal_text(sentence(rng, 15))) for at in range(6))
    finder = ApproximateFinder(items, 0.08)
    for _ in range(60):
        item_id, item = rng.choice(items)
        text = normal_text(f"{sentence(rng, 8)} {changed(rng, item, rng.randint(0, 10))} {sentence(rng, 8)}")
        want = {at: least_distance(own, text) for at, own in items}
        assert finder.find(text) == {at: distance for at, distance in want.items() if distance <= int(len(dict(items)[at]) * 0.08)}


def test_leaks_in_a_table_also_in_several_passes(spark):
    rng = random.Random(6)
    items = [(at, sentence(rng, 20)) for at in range(5)] + [(None, sentence(rng, 20)), (8, None), (9, "short")]
    rows = documents() + [(800 + at, f"Start {text.upper() if at % 2 else text}\n end", None, None, None) for at, text in items[:5]]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (100, 1_000_000):
        found = find_benchmark_items(docs, benchmark, chars_per_pass=size)
        assert sorted(map(tuple, found.collect())) == [(800 + at, at, 0) for at in range(5)]
    assert drop_contaminated(docs, benchmark).count() == len(rows) - 5
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "Who wrote  it?"), (2, "art"), (3, "谁写的"), (4, "  ")]
    texts = ["So: who\nwrote it? She.", "who wrote that?", "a party, smart", "Art", "state of the art.", "party art", "他问谁写的书", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_items(docs, benchmark).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 0), (3, 2, 0), (4, 2, 0), (5, 2, 0), (6, 3, 0)]
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [1, 2, 7]
    assert drop_contaminated(docs, benchmark, min_chars=10).count() == 7


def test_the_longest_rule_of_a_url_decides(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.example.net", "/en/x", "block"), ("org", "/fr/", "allow"), ("a.org", "/", "block"), (None, "/", "block")]
    urls = [None, "", "no scheme/en/", "http://", "http://net/", "http://planet/", "HTTP://A.Example.NET/en/1?x://y", "https://example.net/EN/"]
    urls += ["s://b.example.net/en/x1", "s://c.b.example.net/en/#", "s://a.org/fr/1", "s://b.a.org?/fr/", "s://example.net", "s://x.org/fr/\n2", "s://net./"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'clash' as rule")

    def judged(url):
        _, found, rest = (url or "").partition("://")
        end = min([rest.find(mark) for mark in "/?#" if mark in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in rules if r[0] and (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        return host, path, best and best[0] + best[1], best[2] if best else "allow"

    frame = spark.createDataFrame(rules, "host string, path string, verdict string")
    for size in (1, 100):
        got = judge_urls(pages, frame, rules_per_pass=size).orderBy("page_id").collect()
        assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [judged(url) for url in urls]
