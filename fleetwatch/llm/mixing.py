"""Mixtures of documents by target weights over a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.workspace import materialize

OTHER = "other"
ORDER_BITS = 12  # a leaf's order is searched in 4,096 stretches, then within one of them

Path = tuple[str, ...]


@dataclass(frozen=True)
class Level:
    """One level of the tree: the column that tells its branches apart, and their weights.

    Weights hold among siblings. Values without a weight, and null, form one
    branch named ``other``, whose weight is 0 unless given. So the number of
    leaves is bounded by the weights, not by the data.
    """

    name: str
    value: Column
    weights: Mapping[str, float]

    def label(self) -> Column:
        named = [w for w in self.weights if w != OTHER]
        return F.when(self.value.isin(named), self.value).otherwise(OTHER)


def divide(budget: float, weights: Mapping[str, float], most: Mapping[str, float]) -> dict[str, float]:
    """Divides a budget by weight; what one branch cannot take goes to its siblings, by weight."""
    given = dict.fromkeys(weights, 0.0)
    open_ = {k for k in weights if weights[k] > 0 and most[k] > 0}
    while open_ and budget > 0:
        whole = sum(weights[k] for k in open_)
        full = {k for k in open_ if budget * weights[k] / whole >= most[k]}
        if not full:
            return given | {k: budget * weights[k] / whole for k in open_}
        for k in full:
            given[k] = most[k]
        budget -= sum(most[k] for k in full)
        open_ -= full
    return given


def leaf_budgets(
    supply: Mapping[Path, float], weights: Sequence[Mapping[str, float]], budget: float, max_epochs: float
) -> dict[Path, float]:
    """Tokens to take from each leaf, from the root down.

    A branch's limit is what its leaves hold, read ``max_epochs`` times. A
    leaf's shortage is thus made up by its siblings as far as they can, and
    only what a whole branch lacks by the branch's own siblings.
    """
    branches: dict[str, dict[Path, float]] = {}
    for path, tokens in supply.items():
        branches.setdefault(path[0], {})[path[1:]] = tokens
    # A branch without any weight below it can take nothing.
    most = {k: max_epochs * _usable(below, weights[1:]) for k, below in branches.items()}
    shares = divide(budget, {k: weights[0].get(k, 0.0) for k in branches}, most)
    if len(weights) == 1:
        return {(k,): share for k, share in shares.items()}
    return {
        (k, *path): tokens
        for k, below in branches.items()
        for path, tokens in leaf_budgets(below, weights[1:], shares[k], max_epochs).items()
    }


def _usable(supply: Mapping[Path, float], weights: Sequence[Mapping[str, float]]) -> float:
    return sum(t for path, t in supply.items() if all(w.get(k, 0.0) > 0 for k, w in zip(path, weights)))


def _place(seed: int, epoch: Column, id_col: str) -> Column:
    """A document's place in the seeded order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch.cast("long"), F.col(id_col))


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixture(
    docs: DataFrame,
    levels: Sequence[Level],
    budget: int | None = None,
    tokens: Column | None = None,
    max_epochs: int = 2,
    seed: int = 17,
    id_col: str = "doc_id",
) -> DataFrame:
    """The documents of a mixture, once for each epoch that takes them.

    ``budget`` tokens (by default as many as ``docs`` holds) are divided over
    the tree. Each leaf reads its documents in whole epochs, each in a seeded
    order of its own, and stops in the epoch in which its budget runs out, at
    the document that reaches it. No document is read more than ``max_epochs``
    times. If the tree cannot take the budget, all it can take is returned.

    The result has the columns of ``docs`` and ``epoch``, counted from 0; an
    ``epoch`` column of ``docs`` is replaced. ``tokens`` defaults to the words
    of ``text``; documents without tokens follow their place in the order.
    Rows with one ``doc_id`` (or without any) share a place and are taken
    together. An empty table gives an empty mixture.
    """
    spark = docs.sparkSession
    names = [f"_level{i}" for i in range(len(levels))]
    labels = [level.label().alias(n) for level, n in zip(levels, names)]
    sized = docs.select(F.col(id_col).alias("id"), *labels, (word_count(F.col("text")) if tokens is None else tokens).alias("_tokens"))
    sized = materialize(sized, "mixture-sizes")

    # One row for each leaf of the given tree.
    leaves = sized.groupBy(*names).agg(F.sum("_tokens").alias("n")).collect()
    supply = {tuple(r[n] for n in names): r["n"] or 0 for r in leaves}
    wanted = sum(supply.values()) if budget is None else budget
    budgets = leaf_budgets(supply, [level.weights for level in levels], wanted, max_epochs) if supply else {}
    plan = []
    for path, take in budgets.items():
        whole = int(take // supply[path]) if supply[path] else 0
        plan.append((*path, whole, float(take - whole * supply[path])))
    schema = ", ".join(f"{n} string" for n in names) + ", _whole int, _rest double"
    plan_rows = F.broadcast(spark.createDataFrame(plan, schema))

    ends = _last_places(sized.join(plan_rows, names).where("_rest > 0"), names, seed, "id")
    limits = materialize(plan_rows.join(ends, names, "left"), "mixture-plan")
    base = docs.drop("epoch")
    # Packed, the columns of docs may have any names.
    packed = base.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), *labels)
    taken = packed.join(F.broadcast(limits), names)
    in_part = _place(seed, F.col("_whole"), "id") <= F.col("_last")
    epochs = F.col("_whole") + F.when(in_part, 1).otherwise(0)
    return taken.where(epochs > 0).select("doc.*", F.explode(F.sequence(F.lit(0), epochs - 1)).alias("epoch"))


def _last_places(rows: DataFrame, names: list[str], seed: int, id_col: str) -> DataFrame:
    """For each leaf the place of the document at which the rest of its budget runs out.

    Tokens are first summed over stretches of the order; only the documents of
    the stretch in which the budget runs out are then added up one by one.
    """
    placed = rows.withColumn("_place", _place(seed, F.col("_whole"), id_col))
    placed = placed.withColumn("_stretch", F.shiftright("_place", 64 - ORDER_BITS))
    before = Window.partitionBy(*names).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy(*names, "_rest", "_stretch").agg(F.sum("_tokens").alias("n"))
    stretches = stretches.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # The last stretch that starts within the budget: one row for each leaf.
    reached = stretches.where("_before < _rest").groupBy(*names).agg(
        F.max_by(F.struct("_stretch", "_before"), "_stretch").alias("at")
    )
    edge = placed.join(F.broadcast(reached.select(*names, "at.*")), [*names, "_stretch"])
    earlier = Window.partitionBy(*names).orderBy("_place").rangeBetween(Window.unboundedPreceding, -1)
    summed = edge.withColumn("_start", F.col("_before") + F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)))
    return summed.where("_start < _rest").groupBy(*names).agg(F.max("_place").alias("_last"))
