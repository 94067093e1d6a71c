"""How much life running units have left, learned from failed and from running units."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.maintenance import fused_health_index
from fleetwatch.workspace import materialize

STAGES = 20  # moments of a unit's known life that it is judged at, so long and short lives count alike
HORIZON = 30
FEATURES = ["wear", "wear_square", "log_age"]
REMAINING_DDL = "unit_id BIGINT, last_cycle INT, remaining_life DOUBLE, survival_30 DOUBLE"


def known_lives(clean: DataFrame, as_of: str) -> DataFrame:
    """Per unit with a reading up to ``as_of``: ``last_cycle`` known, ``running`` if later ones follow, and ``end_cycle``."""
    known = F.col("recorded_at") <= F.lit(as_of).cast("timestamp_ntz")
    lives = clean.groupBy("unit_id").agg(
        F.max(F.when(known, F.col("cycle"))).alias("last_cycle"),
        F.bool_or(~known).alias("running"),
        F.max("cycle").alias("end_cycle"),
    )
    return lives.where("last_cycle is not null")


def life_stages(clean: DataFrame, lives: DataFrame, as_of: str) -> DataFrame:
    """The wear of every unit in stages of its known life, with the life it had left or outlived from there."""
    known = clean.where(F.col("recorded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    worn = fused_health_index(known).join(lives.select("unit_id", "last_cycle", "running"), "unit_id")
    stage = F.floor(F.col("cycle") * STAGES / (F.col("last_cycle") + 1)).alias("stage")
    stages = worn.groupBy("unit_id", "last_cycle", "running", stage).agg(
        F.coalesce(F.avg("health_index"), F.lit(0.0)).alias("wear"), F.max("cycle").alias("cycle")
    )
    return stages.select(
        "unit_id",
        "last_cycle",
        "stage",
        "wear",
        (F.col("wear") * F.col("wear")).alias("wear_square"),
        F.log1p("cycle").alias("log_age"),
        (F.col("last_cycle") - F.col("cycle") + 0.5).alias("left"),
        F.when(F.col("running"), 0.0).otherwise(1.0).alias("failed"),
    )


def fit_remaining_life(stages: DataFrame) -> PipelineModel | None:
    """A Weibull regression of the life left; running units count as having outlived what is known of them.

    None if no unit has failed.
    """
    if stages.where("failed = 1").isEmpty():
        return None
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = AFTSurvivalRegression(labelCol="left", censorCol="failed", maxIter=200)
    return Pipeline(stages=[vector, regression]).fit(stages)


def remaining_life(model: PipelineModel, stages: DataFrame) -> DataFrame:
    """For each running unit the median of further cycles, and the chance of more than 30.

    Both come from one distribution, so a median above 30 always goes with a
    chance above one half.
    """
    running = stages.where("failed = 0").groupBy("unit_id").agg(F.max_by(F.struct("last_cycle", *FEATURES, "left"), "stage").alias("s"))
    scale = model.stages[-1].scale
    typical = F.col("prediction")
    chance = F.exp(-F.pow(F.lit(float(HORIZON)) / typical, F.lit(1 / scale)))
    return model.transform(running.select("unit_id", "s.*")).select(
        "unit_id",
        "last_cycle",
        (typical * math.log(2) ** scale).alias("remaining_life"),
        chance.alias("survival_30"),
    )


def prediction_errors(predicted: DataFrame, lives: DataFrame) -> DataFrame:
    """Median absolute error of the predictions, and of the guess that every unit lives as long as failed ones."""
    usual = lives.where("not running").agg(F.median("last_cycle")).first()[0]
    left = F.col("end_cycle") - F.col("last_cycle")
    guess = F.greatest(F.lit(0.0), F.lit(usual) - F.col("last_cycle"))
    both = predicted.join(lives.select("unit_id", "end_cycle"), "unit_id")
    return both.agg(
        F.count(F.lit(1)).alias("units"),
        F.median(F.abs(F.col("remaining_life") - left)).alias("model_error"),
        F.median(F.abs(guess - left)).alias("guess_error"),
    )


def censored_life_model(clean: DataFrame, as_of: str, model_dir: str) -> tuple[DataFrame, DataFrame | None]:
    """Predicts the remaining life of units that run on after ``as_of``.

    Only readings up to then are used. The model is stored in ``model_dir``
    for later predictions. Returns the predictions, one row per running unit,
    and their ``prediction_errors``. Without failed or without running units
    there are no predictions.
    """
    lives = materialize(known_lives(clean, as_of), "known_lives")
    stages = materialize(life_stages(clean, lives, as_of), "life_stages")
    model = fit_remaining_life(stages)
    if model is None or stages.where("failed = 0").isEmpty():
        return clean.sparkSession.createDataFrame([], REMAINING_DDL), None
    model.write().save(model_dir)
    predicted = materialize(remaining_life(model, stages), "remaining_life")
    return predicted, prediction_errors(predicted, lives)
