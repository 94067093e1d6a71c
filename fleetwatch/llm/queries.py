"""The training-data operators as jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import (
    centroids,
    decontamination,
    language_id,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    source_audit,
    token_counts,
)
from fleetwatch.sources.tables import read_table
from fleetwatch.workspace import materialize

N_SHARDS = 24
RULE_POLICY = "v2"

#: Kinds of sites by source, and the share of the mixture that each branch should have among its siblings.
REFERENCE = [f"src{i}" for i in range(1, 10)]
FORUMS = [f"src{i}" for i in range(10, 20)]
DOMAIN_WEIGHTS = {"web": 0.3, "reference": 0.4, "forum": 0.3}
LANGUAGE_WEIGHTS = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1, mixing.OTHER: 0.05}
SOURCE_WEIGHTS = dict.fromkeys(["src0", *REFERENCE, *FORUMS, mixing.OTHER], 1.0)


def mixture_levels() -> list[mixing.Level]:
    source = F.col("source")
    domain = F.when(source.isin(REFERENCE), "reference").when(source.isin(FORUMS), "forum").otherwise("web")
    return [
        mixing.Level("domain", domain, DOMAIN_WEIGHTS),
        mixing.Level("language", F.col("lang"), LANGUAGE_WEIGHTS),
        mixing.Level("source", source, SOURCE_WEIGHTS),
    ]


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return token_counts.token_counts(docs, token_counts.piece_scores(docs))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is good, and whether it is kept."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    scored = quality_classifier.with_quality(docs, quality_classifier.train(docs, labels))
    return scored.select("doc_id", "p_good", (F.col("p_good") >= quality_classifier.LEAST_GOOD).alias("kept"))


def weighted_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the mixture, once for each epoch that reads them."""
    mixed = mixing.mixture(read_table(spark, tables_dir, "documents"), mixture_levels())
    return mixed.select("doc_id", "lang", "source", "epoch")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    return decontamination.benchmark_overlap(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule ledger of every document and the verdict of the current policy."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents"))
    base_failed = quality_rules.fails("base")
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~quality_rules.fails(RULE_POLICY)).alias("kept"),
        "failures",
    )


def rule_ablations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each policy and rule: how many documents fail it, and how many fail it alone."""
    ledger = materialize(quality_rules.rule_ledger(read_table(spark, tables_dir, "documents")), "rule-ledger")
    return quality_rules.ablations(ledger)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.shard_manifest(read_table(spark, tables_dir, "documents"), N_SHARDS)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of every source is from the other sources of its language, and by which terms."""
    return source_audit.source_divergence(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, judged by its text."""
    return language_id.document_languages(read_table(spark, tables_dir, "documents"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    return centroids.cluster_embeddings(read_table(spark, tables_dir, "embeddings"))
