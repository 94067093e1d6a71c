import hashlib
import random

from pyspark.sql import functions as F

from fleetwatch.llm.web_archive import capture_index, merge_runs, url_key, write_archives


def entry(key, time, page, archive, offset):
    return (key, time, page, "response", 0, "", None, archive, offset, 0)


def test_merge_of_runs():
    rng = random.Random(6)
    for k in range(8):
        runs = [
            sorted((entry(rng.choice("abc"), rng.choice([None, "1", "2"]), rng.choice([None, 1, 2]), str(r), i) for i in range(rng.randint(0, 9))),
                   key=lambda e: (e[0], e[1] or "", e[2] or -1, e[7], e[8]))
            for r in range(k)
        ]
        merged = list(merge_runs(runs))
        assert merged == sorted((e for run in runs for e in run), key=lambda e: (e[0], e[1] or "", e[2] or -1, e[7], e[8]))


def test_url_key():
    assert url_key("https://A.example.com/x?y") == "com,example,a)/x?y"
    assert url_key(None) == ")"


def test_round_trip(spark, scratch):
    big = "é\r\n\r\nWARC/1.1\r\n" * 100
    pages = [
        (1, "http://b.org/\r\nX: y", big),
        (2, "http://a.org/1", big),
        (3, "http://a.org/1", "small"),
        (4, "http://a.org/1", "small"),
        (5, None, None),
        (6, "", big + "x"),
        (7, "http://b.org/", big),
        (None, "http://c.org/", big),
        (8, "http://c.org/", "\x00 \n"),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    write_archives(df.withColumn("captured_at", F.timestamp_seconds(F.lit(10**9) - F.col("page_id"))), f"{scratch}/warc")
    rows = capture_index(spark, f"{scratch}/warc").collect()
    expected = {}
    for page, _, html in pages:
        raw = (html or "").encode()
        copy = html == big and page != 7
        expected[page] = (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if copy else "response", 7 if copy else None)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected
    order = [(r.url_key, r.captured_at or "") for r in rows]
    assert order == sorted(order) and len(rows) == len(pages)


def test_no_pages(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string, captured_at timestamp")
    write_archives(none, f"{scratch}/warc")
    assert capture_index(spark, f"{scratch}/warc").count() == 0
