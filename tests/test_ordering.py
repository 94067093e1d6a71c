import pytest
from pyspark.sql import functions as F

from fleetwatch.operators import ordering
from fleetwatch.operators.clean import upsert_corrected_readings
from fleetwatch.operators.detect import assign_alert_ids
from fleetwatch.operators.drift import drift_onsets
from fleetwatch.operators.frames import column_stats
from fleetwatch.operators.ordering import unit_blocks
from tests.helpers import reading, readings_df


def test_only_long_units_are_cut_into_blocks(spark):
    lives = {1: 10, 2: 4, 3: 5, 4: 1}
    rows = spark.createDataFrame([(u, c) for u, n in lives.items() for c in range(n)], "unit_id long, cycle int")
    blocks = {}
    for r in unit_blocks(rows, halo=1, block_rows=4).collect():
        blocks.setdefault((r["unit_id"], r["_block"]), []).append((r["cycle"], r["_halo"]))
    assert {u for u, b in blocks if b == -1} == {2, 4}
    own = {k: sorted(c for c, halo in v if not halo) for k, v in blocks.items()}
    assert all(len(cycles) <= 4 for cycles in own.values())
    for unit, n in lives.items():
        assert sorted(c for (u, _), cycles in own.items() if u == unit for c in cycles) == list(range(n))


def test_clean_readings_of_a_unit_stay_together(spark):
    raw = readings_df(spark, [reading(u, c) for c in range(1, 21) for u in range(1, 41)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = upsert_corrected_readings(raw).select("unit_id", F.spark_partition_id().alias("p")).distinct().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = len({r["p"] for r in placed})
    assert parts > 1
    assert len(placed) < 40 + parts


@pytest.mark.parametrize("detector", [drift_onsets])
def test_units_of_usual_length_are_not_numbered(spark, monkeypatch, detector):
    def number_rows(*_):
        raise AssertionError("numbered")

    monkeypatch.setattr(ordering, "number_rows", number_rows)
    rows = [reading(1, c, {"sensor_2": 100.0 + c % 2 + (50 if c > 40 else 0)}) for c in range(1, 61)]
    assert detector(upsert_corrected_readings(readings_df(spark, rows)), ["sensor_2"]).count() > 0


def test_alerts_are_detected_once_for_their_numbering(spark):
    judged = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def grade(cycle):
        judged.add(1)
        return "LOW"

    alerts = spark.range(40).select(
        (F.col("id") % 4).alias("unit_id"), F.col("id").cast("int").alias("cycle"), F.lit("sensor_2").alias("sensor_name")
    )
    numbered = assign_alert_ids(alerts.withColumn("severity", grade("cycle")))
    first = numbered.orderBy("alert_id").first()
    assert (first["alert_id"], first["unit_id"], first["cycle"]) == (1, 0, 0)
    assert judged.value == 40


def test_column_stats_are_those_of_each_column(spark):
    rows = [(1, 1.0, None), (1, 4.0, None), (2, 7.0, 5.0)]
    df = spark.createDataFrame(rows, "unit_id long, a double, b double")
    stats = {"top": F.max, "n": F.count}
    per_unit = column_stats(df, ["unit_id"], ["a", "b"], stats).orderBy("unit_id").collect()
    assert [tuple(r) for r in per_unit] == [(1, 4.0, 2, None, 0), (2, 7.0, 1, 5.0, 1)]
    assert [tuple(r) for r in column_stats(df, [], ["a"], stats).collect()] == [(7.0, 3)]
    assert [tuple(r) for r in column_stats(df.limit(0), [], ["a"], {"top": F.max}).collect()] == [(None,)]
