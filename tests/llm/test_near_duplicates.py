"""SimHash groups against a comparison of all pairs, and connected components."""

import random

import xxhash
from corpus import LOWER, SCHEMA, documents

from meterline.llm.components import connected_components
from meterline.llm.simhash import link_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = (text or "").translate(LOWER).encode().split()
    shingles = [b" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def groups(nodes, linked):
    group = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if group[a] != group[b] and linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_duplicates_reach_each_other(spark):
    rows = [row for row in documents() if row[0] is not None]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {row[:2]: plain_fingerprint(row[1]) for row in rows}
    assert sorted((r.doc_id, r.fingerprint) for r in got) == sorted((row[0], f"{prints[row[:2]]:016x}") for row in rows)
    near = groups(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for (doc_id, _), value in prints.items():
        least[near[value]] = min(doc_id, least.get(near[value], doc_id))
    assert all(r.component_id == least[near[int(r.fingerprint, 16)]] for r in got)


def test_crowded_keys_lose_no_link(spark):
    rng = random.Random(11)
    centre = rng.getrandbits(64)
    values = {rng.getrandbits(64) for _ in range(50)}
    for _ in range(250):
        value = centre
        for _ in range(rng.randint(0, 5)):
            value ^= 1 << rng.randrange(64)
        values.add(value)
    signed = sorted(value - (value >> 63 << 64) for value in values)
    frame = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    want = groups(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    for crowd in (5, 10_000):
        got = {r.node: r.component for r in link_fingerprints(frame, crowd).collect()}
        assert {value: got.get(value, value) for value in signed} == want


def test_documents_without_id_or_rows(spark):
    frame = spark.createDataFrame([(None, "a b c d"), (None, None), (4, "a b c d")], "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.component_id) for r in near_duplicates(frame).collect() if r.component_id) == [(-1, 4), (4, 4)]
    assert near_duplicates(frame.limit(0)).count() == 0


def test_connected_components_of_a_chain_and_a_star(spark):
    links = [(at, at + 1) for at in range(40)] + [(100, at) for at in range(101, 130)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}
