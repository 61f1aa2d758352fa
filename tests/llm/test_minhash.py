"""Groups of similar shingle sets against a comparison of all pairs."""

import random

from corpus import LOWER, SCHEMA, documents, sentence
from test_near_duplicates import groups

from meterline.llm.minhash import match_threshold, similar_documents


def plain_set(text):
    words = (text or "").translate(LOWER).encode().split()
    return frozenset(tuple(words[at : at + 3]) for at in range(max(1, len(words) - 2))) if words else frozenset()


def expected(rows):
    """doc_id, n_shingles, component_id and kept of each row, by comparing all sets."""
    sets = [plain_set(row[1]) for row in rows]
    named = sorted({own for row, own in zip(rows, sets) if row[0] is not None and own}, key=sorted)
    at = groups(range(len(named)), lambda a, b: 100 * len(named[a] & named[b]) >= 85 * len(named[a] | named[b]))
    group = {own: at[place] for place, own in enumerate(named)}
    least = {}
    for row, own in zip(rows, sets):
        if row[0] is not None and own:
            least[group[own]] = min(row[0], least.get(group[own], row[0]))
    for row, own in zip(rows, sets):
        component = row[0] if row[0] is None or not own else least[group[own]]
        yield row[0], len(own), component, component == row[0]


def ordered(rows):
    return sorted(rows, key=lambda row: tuple((x is None, x or 0) for x in row))


def test_groups_of_odd_documents_equal_those_of_all_pairs(spark):
    rows = documents()
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert ordered(map(tuple, got)) == ordered(expected(rows))


def test_crowd_of_altered_copies_loses_no_link(spark):
    """Copies of one text with more and more changes, some linked only through others."""
    rng = random.Random(5)
    base, texts = sentence(rng, 70).split(), []
    for changes in [0] * 3 + [1, 2, 3, 4, 5] * 24:
        words = list(base)
        for _ in range(changes):
            words[rng.randrange(len(words))] = rng.choice("abcdefgh")
        texts.append(" ".join(words))
    rows = [(at, text) for at, text in enumerate(rng.sample(texts, len(texts)))]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = list(expected(rows))
    assert 1 < len({row[2] for row in want}) < len(rows)
    assert ordered(map(tuple, got)) == ordered(want)


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_match_threshold_misses_few_similar_sets():
    assert match_threshold(0.85) == 15
    assert match_threshold(1.0) == 32
