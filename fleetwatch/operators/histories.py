"""Forecasts from past units whose wear once looked like that of running units now."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.operators.clean import unit_last_cycle
from fleetwatch.operators.frames import attach_row
from fleetwatch.operators.maintenance import fused_health_index
from fleetwatch.operators.ordering import blocked_sequence, number_rows
from fleetwatch.workspace import materialize

HISTORIES_DDL = "unit_id BIGINT, rank INT, past_unit_id BIGINT, matched_cycle INT, distance DOUBLE, rul INT"
FOUND_DDL = "unit_id BIGINT, past_unit_id BIGINT, distance DOUBLE, matched_cycle INT"
#: Most successive stretches, and running units, that are compared in one product of matrices.
PIECE = 256
UNITS_AT_ONCE = 1024
#: Bound on the error of a squared distance in single precision, as a share of both squared lengths.
ROUNDING = 1e-5


def similar_unit_histories(
    clean: DataFrame, as_of: str, k: int = 5, length: int = 30, block_rows: int = 500_000, block_units: int = 100_000
) -> DataFrame:
    """The ``k`` past units that came nearest to each running unit's latest wear, from what is known at ``as_of``.

    A unit runs if it also has readings after ``as_of``; a unit with earlier ones
    only is past. The fused health index is computed from the known readings
    alone. See ``nearest_histories``.
    """
    known_by = F.col("recorded_at") <= F.lit(as_of).cast("timestamp_ntz")
    known = materialize(clean.where(known_by), "known_readings")
    running = clean.where(~known_by).select("unit_id").distinct()
    lives = unit_last_cycle(known).join(running.withColumn("running", F.lit(True)), "unit_id", "left")
    return nearest_histories(fused_health_index(known), lives.fillna(False, "running"), k, length, block_rows, block_units)


def nearest_histories(
    health: DataFrame, lives: DataFrame, k: int = 5, length: int = 30, block_rows: int = 500_000, block_units: int = 100_000
) -> DataFrame:
    """Compares each running unit's last ``length`` values with every such stretch of the past units.

    ``lives`` has one row per unit: ``unit_id``, ``last_cycle`` and ``running``.
    The distance is the root of the mean squared difference. Of a past unit only
    the nearest stretch counts, the earliest of equally near ones; equally near
    units rank by id. NULLs are left out, and units with too few values take no
    part.

    Running units and past values meet in blocks of bounded size. A running unit
    is only its last values, so these are repeated for every block of past
    values, and past values only for every ``block_units`` running units.
    """
    known = health.where("health_index is not null").select("unit_id", "cycle", "health_index")
    rows = known.join(lives.select("unit_id", "running"), "unit_id")
    values = materialize(blocked_sequence(rows, ["unit_id"], "cycle", length - 1, block_rows), "known_wear")
    numbered = number_rows(_latest(values.where("running and not _halo"), length), ["unit_id"], "place")
    queries = materialize(numbered.withColumn("_group", F.floor((F.col("place") - 1) / block_units)), "latest_wear")
    columns = [c.split()[0] for c in FOUND_DDL.split(", ")]
    past = values.where("not running").select("_block", "_halo", "unit_id", "cycle", "health_index")

    def each(df: DataFrame, other: DataFrame, name: str) -> DataFrame:
        """Repeats the rows for every block of the other side; there are none if that side is empty."""
        top = other.agg(F.max(name).alias("_top"))
        return attach_row(df, top).where("_top is not null").withColumn(name, F.explode(F.sequence(F.lit(0), "_top"))).drop("_top")

    def search(units: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        stretches = _Stretches(rows, length)
        if units.empty or not len(stretches.ends):
            return pd.DataFrame(columns=columns)
        ids, latest = units["unit_id"].to_numpy(), np.stack(units["latest"].to_numpy())
        tiles = [slice(i, i + UNITS_AT_ONCE) for i in range(0, len(ids), UNITS_AT_ONCE)]
        return pd.concat([stretches.nearest(ids[t], latest[t], k) for t in tiles], ignore_index=True)[columns]

    found = (
        each(queries, past, "_block")
        .groupBy("_group", "_block")
        .cogroup(each(past, queries, "_group").groupBy("_group", "_block"))
        .applyInPandas(search, FOUND_DDL)
    )
    nearest = found.groupBy("unit_id", "past_unit_id").agg(F.min(F.struct("distance", "matched_cycle")).alias("m"))
    order = Window.partitionBy("unit_id").orderBy("m.distance", "past_unit_id")
    ranked = nearest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ends = lives.select(F.col("unit_id").alias("past_unit_id"), "last_cycle")
    return ranked.join(ends, "past_unit_id").select(
        "unit_id", "rank", "past_unit_id", "m.matched_cycle", "m.distance", (F.col("last_cycle") - F.col("m.matched_cycle")).alias("rul")
    )


def _latest(values: DataFrame, length: int) -> DataFrame:
    """The last ``length`` values of each unit, in cycle order, as the array ``latest``.

    ``_seq`` numbers the values of a unit without gaps, so the last ones are
    found without gathering a long life.
    """
    ends = values.groupBy("unit_id").agg(F.max("_seq").alias("end"))
    pair = F.struct("_seq", "health_index")
    last = values.join(ends, "unit_id").where(F.col("_seq") > F.col("end") - length).groupBy("unit_id").agg(F.collect_list(pair).alias("p"))
    ordered = F.transform(F.array_sort("p"), lambda p: p["health_index"])
    return last.where(F.size("p") == length).select("unit_id", ordered.alias("latest"))


class _Stretches:
    """All stretches of successive values that end in one block of past units' values.

    Squared distances of many pairs at once come from a product of matrices in
    single precision. They only rule pieces out, with room for their rounding;
    the distances of what is left are computed from the differences.
    """

    def __init__(self, rows: pd.DataFrame, length: int):
        rows = rows.sort_values(["unit_id", "cycle"])
        units, cycles, own = rows["unit_id"].to_numpy(), rows["cycle"].to_numpy(), ~rows["_halo"].to_numpy(dtype=bool)
        values = rows["health_index"].to_numpy(dtype=float)
        ends = np.arange(length - 1, len(rows))
        ends = ends[(units[ends] == units[ends - length + 1]) & own[ends]]
        self.length, self.ends, self.units, self.cycles = length, ends, units[ends], cycles[ends]
        if not len(ends):
            return
        self.windows = np.lib.stride_tricks.sliding_window_view(values, length)
        # Pieces are successive stretches of one unit.
        firsts = np.flatnonzero(np.r_[True, self.units[1:] != self.units[:-1]])
        sizes = np.diff(np.r_[firsts, len(ends)])
        self.starts = np.concatenate([np.arange(f, f + n, PIECE) for f, n in zip(firsts, sizes)])
        self.stops = np.r_[self.starts[1:], len(ends)]
        self.first_pieces = np.searchsorted(self.starts, firsts)

    def _piece(self, i: int) -> np.ndarray:
        first = self.ends[self.starts[i]] - self.length + 1
        return self.windows[first : first + self.stops[i] - self.starts[i]]

    def nearest(self, ids: np.ndarray, latest: np.ndarray, k: int) -> pd.DataFrame:
        """The ``k`` nearest past units of each running unit, with the distance and last cycle of the nearest stretch."""
        with np.errstate(over="ignore", invalid="ignore"):
            squares = (latest * latest).sum(axis=1)
            factors = np.vstack([-2 * latest.T, squares, np.ones(len(ids))]).astype(np.float32)
            low = np.empty((len(self.starts), len(ids)), np.float32)
            longest = np.empty((len(self.starts), 1))
            for i in range(len(self.starts)):
                piece = self._piece(i)
                own = np.einsum("ij,ij->i", piece, piece)
                longest[i] = own.max()
                table = np.empty((len(piece), self.length + 2), np.float32)
                table[:, :-2], table[:, -2], table[:, -1] = piece, 1, own
                (table @ factors).min(axis=0, out=low[i])
            room = (ROUNDING * (longest + squares)).astype(np.float32)
            most = np.minimum.reduceat(low + room, self.first_pieces, axis=0)
            limit = np.partition(most, k - 1, axis=0)[k - 1] if len(most) > k else np.inf
            # Written so that an overflow rules nothing out.
            open_pairs = ~(low - room > limit)
        found = []
        for i in np.flatnonzero(open_pairs.any(axis=1)):
            at = np.flatnonzero(open_pairs[i])
            gaps = self._piece(i) - latest[at][:, None]
            distances = np.sqrt((gaps * gaps).mean(axis=2))
            best = distances.argmin(axis=1)
            found.append((ids[at], np.full(len(at), self.units[self.starts[i]]), distances[np.arange(len(at)), best], self.cycles[self.starts[i] + best]))
        names = ["unit_id", "past_unit_id", "distance", "matched_cycle"]
        pairs = pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))
        pairs = pairs.sort_values(["unit_id", "distance", "past_unit_id", "matched_cycle"]).drop_duplicates(["unit_id", "past_unit_id"])
        return pairs.groupby("unit_id").head(k)
