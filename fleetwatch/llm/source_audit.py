"""How the word use of each source differs from the other sources of its language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.operators.ordering import number_rows
from fleetwatch.workspace import materialize

MIN_DOCS = 30  # a term needs so many documents of its language
TOP_TERMS = 50
SMOOTHING = 5
UNIT = 1_000_000_000  # shares of terms are counted in billionths
BLOCK_TERMS = 4_096
SORTED_TERMS = 1 << 18  # terms that one task sorts
HELD_TERMS = 300_000  # distinct terms that a task counts before it passes them on

# Terms are runs of letters and non-ASCII characters.
_TERMS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, occurrences ``n`` and documents ``n_docs``, combined within tasks only."""

    def passed_on(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, n_docs) in found.items():
            terms = pa.array(n, pa.binary()).cast(pa.string())
            origin = [pa.repeat(x, len(n)) for x in (lang, source)]
            columns = [*origin, terms, pa.array(n.values(), pa.int64()), pa.array([n_docs[t] for t in n], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "n_docs"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i) for i in range(3))):
                terms = text.as_py().translate(_TERMS).split()
                n, n_docs = found[lang.as_py(), source.as_py()]
                n.update(terms)
                n_docs.update(set(terms))
            if sum(len(n) for n, _ in found.values()) > HELD_TERMS:
                yield from passed_on(found)
                found.clear()
        yield from passed_on(found)

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, "lang string, source string, term string, n long, n_docs long"
    )


def _share(n: Column) -> Column:
    """The smoothed share of a term with ``n`` occurrences among ``total`` ones of ``terms`` terms, in exact arithmetic."""
    whole = (n + SMOOTHING).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", whole, (F.col("total") + SMOOTHING * F.col("terms")).cast("decimal(19,0)")) + 1


def _run_lengths(places: np.ndarray, shares: np.ndarray, default: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal shares begin, and the share of each run; ``default`` holds at all other places."""
    column = np.full(size, default, np.int64)
    column[places] = shares
    starts = np.flatnonzero(np.r_[True, column[1:] != column[:-1]][:size])
    return starts, column[starts]


def _difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], size: int) -> int:
    """The summed difference of two run-length columns: one step for each stretch on which neither changes."""
    bounds = np.union1d(a[0], b[0])
    x, y = (shares[np.searchsorted(starts, bounds, "right") - 1] for starts, shares in (a, b))
    return int(np.abs(x - y) @ np.diff(np.r_[bounds, size]))


def _block_differences(rows: pd.DataFrame) -> pd.DataFrame:
    """Differences between all sources of a language over one block of its terms.

    Rows with a ``source`` name the sources and the share of terms that they
    lack; the others hold the shares of the terms that occur in them.
    """
    named = rows["source"].notna()
    sources = rows[named].sort_values("rank")
    cells = dict(tuple(rows[~named].groupby("rank")[["place", "share"]]))
    size = int(rows["place"].max()) + 1 if cells else 0
    none = rows.iloc[:0]
    runs = []
    for rank, default in zip(sources["rank"], sources["share"]):
        own = cells.get(rank, none)
        runs.append(_run_lengths(own["place"].to_numpy(int), own["share"].to_numpy(np.int64), default, size))
    found = [(a, b, _difference(runs[a], runs[b], size)) for a, b in combinations(range(len(runs)), 2)]
    a, b, value = np.array(found, np.int64).reshape(-1, 3).T
    names = sources["source"].to_numpy()
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[a], "item": names[b], "value": value})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Compares the sources of each language by their shares of its common terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` gives the difference to every other source of the language,
    summed over all terms in at least ``min_docs`` of its documents. Part
    ``term`` gives the ``top_terms`` terms by which a source most exceeds its
    language. Shares are smoothed and counted in billionths.

    For the sums, terms with similar counts in all sources are put next to
    each other, so a source's column is a few runs of equal shares. The terms
    of a language are cut into blocks, and the differences of blocks add up. A
    task holds one block with all sources of its language, each pair of which
    is a row of the result.

    A null text, language or source is read as an empty one. Repeated rows
    count as documents of their own. Other columns are ignored; an empty table
    gives no rows, and a source alone in its language has no pairs.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Dealt by language and term, both groupings find their rows in one place.
    counts = _term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    terms = counts.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
    kept = materialize(terms.where(F.col("n_docs") >= min_docs).select("lang", "term", "uses"), "audit-terms")

    uses = kept.select("lang", "term", F.inline("uses"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    vocabulary = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    # Sources with few terms come first: their columns have the longest runs.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("total", "source"))
    groups = materialize(groups.fillna(0, ["total", "terms"]).withColumn("rank", rank), "audit-sources")

    ranked = materialize(uses.join(groups, ["lang", "source"]).select("lang", "term", "source", "rank", "n", _share(F.col("n")).alias("share")), "audit-shares")
    summed = _pair_differences(ranked, groups, block_terms)
    pairs = summed.unionByName(summed.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    return _ranked(pairs, "pair").unionByName(_ranked(_excesses(ranked, groups), "term").where(F.col("rank") <= top_terms))


def _pair_differences(ranked: DataFrame, groups: DataFrame, block_terms: int) -> DataFrame:
    profile = F.array_sort(F.collect_list(F.struct("rank", "share"))).alias("profile")
    profiles = ranked.groupBy("lang", "term").agg(profile)
    # Spark's driver sees sample rows of every task of this sort, so there are few tasks for a small vocabulary.
    tasks = 1 + (groups.select("lang", "terms").distinct().agg(F.sum("terms")).first()[0] or 0) // SORTED_TERMS
    numbered = materialize(number_rows(profiles, ["lang", "profile", "term"], "number", tasks), "audit-order")
    bounds = numbered.groupBy("lang").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    # One row for each language.
    place = F.col("number") - F.col("first")
    cells = numbered.join(F.broadcast(bounds), "lang").select("lang", place.alias("place"), F.inline("profile"))
    cells = cells.select(
        "lang",
        F.floor(F.col("place") / block_terms).alias("block"),
        (F.col("place") % block_terms).alias("place"),
        "rank",
        F.lit(None).cast("string").alias("source"),
        "share",
    )
    last_block = F.floor((F.col("last") - F.col("first")) / block_terms)
    blocks = groups.join(bounds, "lang", "left").withColumn("block", F.explode(F.sequence(F.lit(0), F.coalesce(last_block, F.lit(0)))))
    unused = F.when(F.col("terms") > 0, _share(F.lit(0))).otherwise(0)
    heads = blocks.select("lang", "block", F.lit(None).cast("long").alias("place"), "rank", "source", unused.alias("share"))
    differences = cells.unionByName(heads).groupBy("lang", "block").applyInPandas(_block_differences, "lang string, source string, item string, value long")
    return differences.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _excesses(ranked: DataFrame, groups: DataFrame) -> DataFrame:
    """By how much each term's share in a source exceeds that in the language."""
    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    common = ranked.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(whole, "lang")
    common = common.select("lang", "term", _share(F.col("n")).alias("usual"))
    value = F.col("share") - F.col("usual")
    return ranked.join(common, ["lang", "term"]).where(value > 0).select("lang", "source", F.col("term").alias("item"), value.alias("value"))


def _ranked(items: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return items.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
