"""Near-duplicate groups against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random

import pytest
import xxhash

from orderrisk.llm.components import connected_components
from orderrisk.llm.simhash import near_duplicate_groups, near_links


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(prints, max_bits):
    """Smallest reachable id per id, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= max_bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("bucket_limit", [256, 1])
def test_groups_match_all_pairs(spark, bucket_limit):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(25):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 60, 400]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(words)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 3 + 1, " ".join(copy), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, " \t\n", "x"), (903, "É ÀB É", "x"), (904, "É Àb É", "x"),
             (0, rows[-1][1], "x"), (905, "word " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(5)
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id)
           for r in near_duplicate_groups(docs, bucket_limit=bucket_limit).collect()}
    prints = {i: fingerprint(t) for i, t, _ in rows}
    assert {i: p for i, (p, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == groups(prints, 3)


@pytest.mark.parametrize("max_bits", [1, 3, 5])
@pytest.mark.parametrize("bucket_limit", [256, 2])
def test_links_reach_every_close_fingerprint(spark, max_bits, bucket_limit):
    rng = random.Random(max_bits)
    prints = {}
    for i in range(120):
        base = rng.choice([0, (1 << 64) - 1, 0x0123456789ABCDEF])
        for b in rng.sample(range(64), rng.randint(0, 4)):
            base ^= 1 << b
        if base not in prints.values():
            prints[i] = base
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    nodes = spark.createDataFrame(rows, "node long, fingerprint long")
    links = [tuple(r) for r in near_links(nodes, max_bits, bucket_limit).distinct().collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= max_bits for a, b in links)
    found = {i: i for i in prints}
    for _ in prints:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    assert found == groups(prints, max_bits)


def test_repeated_rows_null_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "other text")], schema)
    got = sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicate_groups(rows).collect())
    assert got == [("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")]
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(11, 61)}, **{i: 100 for i in range(101, 160)}}
