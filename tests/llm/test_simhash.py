import random
import re

import pytest
import xxhash

from fleetwatch.llm.components import connected_components
from fleetwatch.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_links


def slow_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values, linked):
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    order = sorted(parent)
    for i, a in enumerate(order):
        for b in order[:i]:
            if linked(a, b):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {v: root(v) for v in order}


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("max_run", [1024, 7, 1])
def test_links_span_all_close_fingerprints(spark, max_run):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    for centre in list(values)[:3]:
        for _ in range(40):
            value = centre
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                value ^= 1 << bit
            values.add(value)
    values = [signed(v) for v in values]
    expected = slow_groups(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    fps = spark.createDataFrame([(v,) for v in values], "fp long")
    links = near_links(fps, 4, max_run)
    got = dict(tuple(r) for r in connected_components(links, "a", "b").collect())
    assert {v: got.get(v, v) for v in values} == expected


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    words = ["alpha", "Beta", "gamma", "Étude", "delta", "x\u00a0y", "1"]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(25)]
    texts = base + [b + " tail" for b in base] + [b.upper() for b in base[:5]]
    texts += [None, "", " \t\n", "one two", "ONE  two", "\x1c a b c d e"]
    docs = [(i, t, "other") for i, t in enumerate(texts)]
    got = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string, fp string")).collect()
    prints = {i: slow_fingerprint(t) for i, t, _ in docs}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    expected = slow_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in got} == expected


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(3, text), (3, text), (1, text + " end"), (2, "quite another text of a few words"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in drop_near_duplicates(docs).collect()) == [0, 1, 2]


def test_texts_that_share_an_id_stay_apart(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(300)) for name in "abc")
    rows = [(5, a, 1), (5, b, 2), (5, b, 2), (3, c, 3), (5, c, 4), (7, a, 5), (None, a, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.fp for r in kept.collect()) == [1, 2, 3, 6]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0


def test_components_of_long_chain_and_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    expected = {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 560)} | {8: 8, 9: 8}
    assert len(got) == len(expected)
    assert dict(tuple(r) for r in got) == expected
