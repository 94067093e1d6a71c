import pytest
from pyspark.sql import functions as F

from fleetwatch.llm.mixing import Level, divide, leaf_budgets, mixture


def test_shortage_goes_to_siblings_before_ancestors():
    supply = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "x"): 500.0, ("b", "z"): 7.0}
    weights = [{"a": 0.5, "b": 0.5}, {"x": 0.5, "y": 0.5}]
    # x of a lacks 40 of its 50: y of a makes them up. z has no weight.
    assert leaf_budgets(supply, weights, 200, 1) == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100, ("b", "z"): 0}
    # All of a lacks 40: b makes them up.
    assert leaf_budgets(supply, weights, 300, 1) == {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 190, ("b", "z"): 0}
    assert leaf_budgets(supply, weights, 10_000, 2)[("b", "x")] == 1000


def test_divide():
    assert divide(10, {"a": 1, "b": 3}, {"a": 99, "b": 99}) == {"a": 2.5, "b": 7.5}
    assert divide(10, {"a": 1, "b": 0}, {"a": 4, "b": 99}) == {"a": 4, "b": 0}
    assert divide(0, {"a": 1}, {"a": 4}) == {"a": 0}


LEVELS = lambda: [Level("lang", F.col("lang"), {"en": 0.75, "de": 0.25}), Level("source", F.col("source"), {"s": 1, "other": 1})]


@pytest.mark.parametrize("budget", [None, 500, 5000, 100_000])
def test_mixture_follows_the_plan(spark, budget):
    rows = [(i, "w " * (i % 7), ["en", "de", "xx"][i % 3], [None, "s"][i % 2], "e", "w") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch string, _whole string")
    got = [(r.doc_id, r.epoch) for r in mixture(docs, LEVELS(), budget).collect()]
    assert len(got) == len(set(got))
    size = {i: i % 7 for i in range(600)}
    supply = {}
    for i, _, lang, source, *_ in rows:
        path = ({"en": "en", "de": "de"}.get(lang, "other"), source or "other")
        supply.setdefault(path, []).append(i)
    wanted = leaf_budgets(
        {p: sum(size[i] for i in ids) for p, ids in supply.items()}, [{"en": 0.75, "de": 0.25}, {"s": 1, "other": 1}], budget or sum(size.values()), 2
    )
    for path, ids in supply.items():
        taken = [(i, e) for i, e in got if i in set(ids)]
        tokens = sum(size[i] for i, _ in taken)
        assert wanted[path] <= tokens + 1e-6 and tokens < wanted[path] + 7
        epochs = [{i for i, e in taken if e == n} for n in (0, 1)]
        assert epochs[1] <= epochs[0]
        assert not epochs[1] or epochs[0] == set(ids)
    again = [(r.doc_id, r.epoch) for r in mixture(docs.repartition(7), LEVELS(), budget).collect()]
    assert set(again) == set(got)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s"), (1, "a b", "en", "s"), (None, None, None, None)], "doc_id long, text string, lang string, source string")
    assert mixture(docs, LEVELS(), max_epochs=1).count() == 2
    assert mixture(docs.limit(0), LEVELS()).count() == 0
