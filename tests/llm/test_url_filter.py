from fleetwatch.llm.url_filter import judge_urls

RULES = [("bad.com", "/", "block"), ("ok.bad.com", "/fine/", "allow"), ("net", "/es/", "block")]


def judge(spark, urls, links):
    pages = spark.createDataFrame([(i, u, "mine", "mine") for i, u in enumerate(urls)], "page_id long, url string, host string, alias_blocked string")
    edges = spark.createDataFrame(links, "source string, target string")
    rows = judge_urls(pages, edges, RULES).collect()
    assert len(rows) == len(urls) and all(r.alias_blocked == "mine" for r in rows)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}


def test_rules_and_aliases(spark):
    urls = [
        "http://WWW.bad.com/x?y#z",
        "https://ok.bad.com/fine/1",
        "https://notbad.com/",
        "http://a.net/es/1#f",
        "http://a.net/ES/1",
        "http://short/1",
        "http://other/2",
        None,
        "no scheme",
        "x://",
        "http://short/1",
        "http://h?q=/es/",
    ]
    links = [
        ("http://short/1", "http://hop/1"),
        ("http://hop/1", "http://WWW.bad.com/x?y#z"),
        ("http://other/2", "http://hop/3"),
        ("http://hop/3", "https://ok.bad.com/fine/1"),
        ("http://hop/3", "http://bad.com/2"),
        (None, "http://bad.com/2"),
    ]
    assert judge(spark, urls, links) == {
        0: ("www.bad.com", "/x", "bad.com/", "block"),
        1: ("ok.bad.com", "/fine/1", "ok.bad.com/fine/", "allow"),
        2: ("notbad.com", "/", None, "allow"),
        3: ("a.net", "/es/1", "net/es/", "block"),
        4: ("a.net", "/ES/1", None, "allow"),
        5: ("short", "/1", None, "block"),
        6: ("other", "/2", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("short", "/1", None, "block"),
        11: ("h", "", None, "allow"),
    }


def test_no_pages_and_no_links(spark):
    assert judge(spark, [], []) == {}
    assert judge(spark, ["http://bad.com/"], [])[0][3] == "block"
