"""From raw documents to shards of training data, stage by stage.

Each stage takes the documents that its predecessor kept, with all their
columns. ``run`` stores every stage's result in the shared folder, so a lost
executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.llm.decontamination import drop_contaminated
from fleetwatch.llm.mixing import mixture
from fleetwatch.llm.quality_classifier import drop_rejected
from fleetwatch.llm.queries import N_SHARDS, mixture_levels
from fleetwatch.llm.sharding import with_shard
from fleetwatch.llm.simhash import drop_near_duplicates
from fleetwatch.sources.tables import read_table
from fleetwatch.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier rejects."""
    return drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings domains, languages and sources to their target weights."""
    return mixture(docs, mixture_levels()).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assigns every document to a shard."""
    return with_shard(docs, N_SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_clear_of_benchmark),
    ("mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
