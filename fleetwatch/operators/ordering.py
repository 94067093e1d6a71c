"""Order-dependent building blocks that stay parallel under key skew.

A window partitioned by unit puts every row of a unit into one task; with a
hot unit holding a large share of the rows that task becomes the whole job.
These helpers number rows in a global order with a range-partitioned sort
(range boundaries split a hot key over many partitions) and cut the ordered
rows into fixed-size blocks, so that per-group sequence logic runs on bounded
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.workspace import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(
    df: DataFrame,
    order_cols: list[str | Column],
    id_col: str = "row_id",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``id_col`` = 1, 2, ... N in the order of ``order_cols``.

    The order columns must identify a row, so that the numbering is
    deterministic and repartitioning the input changes no id. Rows are
    range-partitioned and sorted, each row records its partition and position,
    and the partition sizes (one row per partition) give each partition's
    offset. Only the per-partition counts are ever gathered in one place.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_rowpos", F.monotonically_increasing_id())
    )
    # Written once, the positions no longer depend on a recomputation.
    staged = materialize(ranged, "numbered").withColumn(
        "_part", F.shiftright(F.col("_rowpos"), _LOCAL_BITS)
    )
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_rowpos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One row per partition: the broadcast side is bounded by the partition count.
    return (
        staged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + local + F.lit(1)).cast("long"))
        .drop("_part", "_offset", "_rowpos")
    )


def blocked_sequence(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    halo: int,
    block_rows: int = 1_000_000,
) -> DataFrame:
    """Cuts each group's ordered rows into blocks of at most ``block_rows`` rows.

    Adds ``_seq`` (global position in group, then order), ``_block`` and
    ``_halo``. The ``halo`` rows before each block are repeated in it with
    ``_halo`` true, so a window over ``(_block, *group_cols)`` ordered by
    ``order_col`` sees up to ``halo`` preceding rows of its group even across a
    block boundary. Callers keep only rows with ``_halo`` false.
    """
    numbered = number_rows(df, [*group_cols, order_col], "_seq")
    pos = F.col("_seq") - F.lit(1)
    block = F.floor(pos / F.lit(block_rows)).cast("long")
    own = numbered.withColumn("_block", block).withColumn("_halo", F.lit(False))
    if halo <= 0:
        return own
    # A row is in the overlap of every later block that starts at most
    # ``halo`` rows after it: blocks block+1 .. floor((pos + halo) / block_rows).
    last = F.floor((pos + F.lit(halo)) / F.lit(block_rows)).cast("long")
    carried = (
        numbered.where(last > block)
        .withColumn("_block", F.explode(F.sequence(block + F.lit(1), last)))
        .withColumn("_halo", F.lit(True))
    )
    return own.unionByName(carried)


def long_units(df: DataFrame, block_rows: int) -> DataFrame:
    """The units of more than ``block_rows`` rows: few, as each has so many."""
    counts = df.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n"))
    return materialize(counts.where(F.col("n") > block_rows).select("unit_id"), "long_units")


def unit_blocks(df: DataFrame, order_col: str = "cycle", halo: int = 0, block_rows: int = 250_000) -> DataFrame:
    """Adds ``_block`` and ``_halo`` so that a window over ``(_block, unit_id)`` is of bounded size.

    A unit of at most ``block_rows`` rows is left whole, in block -1. Only longer
    ones are numbered and cut as in ``blocked_sequence``, so most rows are neither
    sorted across the fleet nor written.
    """
    long = long_units(df, block_rows)
    whole = df.withColumn("_block", F.lit(-1).cast("long")).withColumn("_halo", F.lit(False))
    if long.isEmpty():
        return whole
    cut = blocked_sequence(df.join(F.broadcast(long), "unit_id", "left_semi"), ["unit_id"], order_col, halo, block_rows)
    return whole.join(F.broadcast(long), "unit_id", "left_anti").unionByName(cut.drop("_seq"))
