import hashlib
import random
import re

import pytest

from fleetwatch.llm.decontamination import benchmark_overlap, drop_contaminated


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def slow_overlap(text, items):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(13, len(own))
        for i in range(len(own) - size + 1) if own else ():
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[i : i + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_overlap_matches_brute_force(spark, block_bytes):
    rng = random.Random(4)
    vocabulary = ["the", "a", "Of", "naïve", "x1", "Ü", "be", "rare", "ÉTÉ"]
    item = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, item(rng.choice([1, 2, 5, 13, 14, 30]) + (i > 3) * 12)) for i in range(14)]
    items += [(20, None), (21, " . "), (13, items[3][1]), (None, "only item without id")]
    texts = [None, "", "only-item WITHOUT id!", "x"]
    for _ in range(40):
        own = rng.choice(items[4:14])[1].split()
        cut = rng.randint(0, 6)
        texts.append(" ".join([item(rng.randint(0, 200)), "-".join(own[cut:]).upper(), item(rng.randint(0, 30))]))
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in benchmark_overlap(docs, bench, block_bytes).collect()}
    assert got == {i: slow_overlap(t, items) for i, t in enumerate(texts)}
    clean = drop_contaminated(docs, bench, block_bytes)
    assert clean.schema == docs.schema
    assert {tuple(r) for r in clean.collect()} == {(i, t, "mine") for i, t in enumerate(texts) if not got[i][-1]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[1:4] for r in benchmark_overlap(docs, none).collect()] == [(2, 0, 0)]
    assert benchmark_overlap(docs.limit(0), none).count() == 0
