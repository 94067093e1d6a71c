import random
import zlib

from fleetwatch.llm.sharding import longest_first, shard_manifest, with_shard


def test_manifest(spark):
    rng = random.Random(1)
    texts = ["é" * rng.randint(0, 300) for _ in range(900)] + ["copy " * 20] * 12 + [None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = shard_manifest(docs, 5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, where, slots = {}, {}, {}
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 8, zlib.crc32(raw), "bytes", None)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert where.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
    assert set(sizes) == set(range(5))
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_large_groups_stay_whole_unless_split(spark):
    rows = [(i, "same text" if i % 2 else f"text {i}", i) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group long")
    placed = with_shard(docs, 6)
    assert placed.columns == ["doc_id", "text", "group", "shard"]
    assert placed.where("text = 'same text'").select("shard").distinct().count() == 1
    assert placed.where("group = doc_id").select("shard").distinct().count() == 6
    loads = [r["count"] for r in with_shard(docs, 6, split_groups=True).groupBy("shard").count().collect()]
    assert len(loads) == 6 and max(loads) < 1.25 * 2000 / 6


def test_equals_a_plain_schedule(spark):
    """Few texts are all dealt one by one: largest group first, each to the least-loaded shard."""
    rng = random.Random(5)
    texts = [c * rng.randint(1, 500) for c in "abcdefghijklmnopqrst" for _ in range(1)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 3)], "doc_id long, text string")
    loads = [0] * 4
    for size in sorted((3 * (len(t) + 8) for t in texts), reverse=True):
        loads[loads.index(min(loads))] += size
    got = shard_manifest(docs, 4).groupBy("shard").sum("size").collect()
    assert sorted(r[1] for r in got) == sorted(loads)


def test_longest_first():
    assert longest_first([(1, 5), (2, 4), (3, 3), (4, 3), (5, 3)], 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}


def test_empty_and_repeated(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert shard_manifest(docs, 3).count() == 3
    assert shard_manifest(docs.limit(0), 3).count() == 0
