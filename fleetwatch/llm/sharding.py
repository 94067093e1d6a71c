"""Shards of nearly equal size in which equal texts stay together."""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.ordering import number_rows
from fleetwatch.workspace import materialize

ROW_OVERHEAD = 8  # bytes of a document besides its text
PARTS_PER_SHARD = 256


def document_size(text: Column) -> Column:
    """UTF-8 bytes of the text, none for null, and a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def longest_first(parcels: list[tuple[int, int]], n_shards: int) -> dict[int, int]:
    """Deals parcels (name, size) to shards: largest first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for name, size in sorted(parcels, key=lambda p: (-p[1], p[0])):
        load, shard = heapq.heappop(loads)
        placed[name] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def with_shard(
    docs: DataFrame, n_shards: int = 24, id_col: str = "doc_id", text_col: str = "text", split_groups: bool = False
) -> DataFrame:
    """Adds ``shard``, 0 to ``n_shards`` - 1, to every row.

    Groups of equal texts (null and empty texts form one) stay in one shard,
    and shards hold as nearly equal numbers of bytes as that allows. A text
    that makes up a third of the corpus thus fills one shard with a third of
    it. With ``split_groups``, a group that is larger than a shard's fair share
    is split by ``id_col`` into as few equal pieces as fit.

    Groups of at least 1/256 of a shard are dealt one by one, and there can be
    no more than 256 of them for each shard. Smaller groups are first bundled
    by hash into as many parcels. The schedule is therefore made over a number
    of parcels that depends on the shards, not on the data. A ``shard`` column
    of ``docs`` is replaced; repeated rows are equal texts; an empty table
    stays empty.
    """
    spark = docs.sparkSession
    n_parcels = n_shards * PARTS_PER_SHARD
    group = F.xxhash64(F.coalesce(text_col, F.lit("")))
    sizes = docs.select(group.alias("group"), document_size(F.col(text_col)).alias("size"))
    groups = materialize(sizes.groupBy("group").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = groups.where(F.col("size") * n_parcels >= total).collect()
    # A group's pieces, each at most a fair share; what exceeds it by a few bytes stays whole.
    pieces = {r["group"]: -(-r["size"] * n_shards * 10 // (total * 11)) if split_groups else 1 for r in large}
    bundle = F.pmod("group", F.lit(n_parcels)).cast("int")
    small = groups.where(F.col("size") * n_parcels < total).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size"))
    parcels = [((None, r["bundle"], 0), r["size"]) for r in small.collect()]
    for r in large:
        n = pieces[r["group"]]
        parcels += [((r["group"], None, piece), r["size"] // n) for piece in range(n)]
    names = [name for name, _ in parcels]
    placed = longest_first([(i, size) for i, (_, size) in enumerate(parcels)], n_shards)

    # Both lookups are bounded by the number of parcels.
    columns = dict(zip(("group", "bundle", "piece"), zip(*names))) if names else {"group": [], "bundle": [], "piece": []}
    kinds = {"group": pa.int64(), "bundle": pa.int32(), "piece": pa.int32()}
    table = {name: pa.array(columns[name], kind) for name, kind in kinds.items()}
    plan = spark.createDataFrame(pa.table(table | {"shard": pa.array([placed[i] for i in range(len(names))], pa.int32())}))
    split = plan.where("group is not null").groupBy("group").agg(F.array_sort(F.collect_list(F.struct("piece", "shard"))).alias("shards"))
    bundles = plan.where("bundle is not null").select("bundle", "shard")
    # Packed, the columns of docs may have any names.
    packed = docs.select(F.struct(*[c for c in docs.columns if c != "shard"]).alias("doc"), F.xxhash64(id_col).alias("id"), group.alias("group"))
    found = packed.withColumn("bundle", bundle).join(F.broadcast(split), "group", "left").join(F.broadcast(bundles), "bundle", "left")
    own = F.get("shards", F.pmod("id", F.size("shards")).cast("int"))["shard"]
    return found.select("doc.*", F.coalesce(own, "shard").alias("shard"))


def with_slots(sharded: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``slot``, 0, 1, ... within each ``shard`` in the given order.

    Rows are numbered by a range-partitioned sort, so no task holds a shard.
    """
    numbered = materialize(number_rows(sharded, ["shard", *order], "_n"), "shard-slots")
    first = numbered.groupBy("shard").agg(F.min("_n").alias("_first"))
    # One row for each shard.
    return numbered.join(F.broadcast(first), "shard").withColumn("slot", F.col("_n") - F.col("_first")).drop("_n", "_first")


def shard_manifest(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """Where every document goes: ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``.

    ``law`` names what the shards keep equal: bytes. They don't grow in place,
    so ``grown_shard`` is null. The checksum of a null text is 0.
    """
    placed = with_shard(docs.select("doc_id", "text"), n_shards).select(
        "doc_id",
        document_size(F.col("text")).alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    return with_slots(placed, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
