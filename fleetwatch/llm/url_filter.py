"""Allow and block decisions for web pages, carried over to aliases of an address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.components import connected_components
from fleetwatch.workspace import materialize

#: Rules as (host, path prefix, verdict).
Rule = tuple[str, str, str]
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    rest = _after_scheme(url)
    return F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), _ASCII_UPPER, _ASCII_UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise("")


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each row's ``host`` and ``path``.

    A rule fits its host and all subdomains if ``path`` starts with the rule's
    path. ``urls`` has ``url``, ``host`` and ``path``, each address once; the
    result has ``url``, ``rule`` and ``verdict`` where a rule fits. Every host
    is looked up by each of its suffixes, so the rules may number millions.
    Of equal rules with different verdicts, ``allow`` wins.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    wanted = urls.where("host <> ''").select("url", "path", F.explode(suffixes).alias("suffix"))
    rank = F.struct(F.length("rule"), "rule", F.col("rule_verdict") == "allow")
    return (
        wanted.join(
            rules.select(
                F.col("host").alias("suffix"),
                F.col("path").alias("rule_path"),
                F.concat("host", "path").alias("rule"),
                F.col("verdict").alias("rule_verdict"),
            ),
            "suffix",
        )
        .where(F.startswith("path", "rule_path"))
        .groupBy("url")
        .agg(F.max_by(F.struct("rule", F.col("rule_verdict").alias("verdict")), rank).alias("best"))
        .select("url", "best.*")
    )


def judge_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``links`` holds redirects and canonical links between addresses in columns
    ``source`` and ``target``; linked addresses are aliases of each other. The
    longest rule that fits an address decides it. An address without a rule is
    blocked if a rule blocks one of its aliases and none allows one: an
    explicit allow anywhere among the aliases takes precedence. All others are
    allowed.

    A null address, or one without ``://``, has an empty host and path, no
    rule, and is allowed unless an alias is blocked. Repeated rows stay
    repeated. Columns of ``pages`` that bear one of the four names are
    replaced; links with a null end are ignored.
    """
    spark = pages.sparkSession
    rule_table = spark.createDataFrame(list(rules), "host string, path string, verdict string")
    address = F.col(url_col)
    known = pages.select(address.alias("url"))
    for end in ("source", "target"):
        known = known.unionByName(links.select(F.col(end).alias("url")))
    known = known.where("url is not null").distinct()
    known = known.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    ruled = materialize(matching_rules(known, rule_table), "url-rules")

    alias = materialize(
        connected_components(links, "source", "target").withColumnRenamed("node", "url"), "url-aliases"
    )
    decided = alias.join(ruled, "url").groupBy("component").agg(
        F.bool_or(F.col("verdict") == "allow").alias("allowed")
    )
    passed_on = alias.join(decided.where("not allowed"), "component").select("url", F.lit(True).alias("alias_blocked"))
    # One row for each address that any decision concerns.
    decisions = ruled.join(passed_on, "url", "full").select(
        F.col("url").alias("_url"), F.col("rule").alias("_rule"), F.col("verdict").alias("_own"), "alias_blocked"
    )
    judged = pages.join(decisions, address == decisions["_url"], "left")
    kept = [pages[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    inherited = F.when(decisions["alias_blocked"], "block").otherwise("allow")
    return judged.select(
        *kept,
        url_host(address).alias("host"),
        url_path(address).alias("path"),
        decisions["_rule"].alias("rule"),
        F.coalesce(decisions["_own"], inherited).alias("verdict"),
    )
