"""Text quality rules: measured once, kept as a ledger, judged by versioned policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"

#: Rules in the order of their bits in the ledger's ``failures``. Each is true for a text that fails it.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars > 15 * n_words or word_chars < 2 * n_words",
    "shouting": "2 * n_capitals > word_chars",
}

#: Versioned policies: the rules that a kept text must pass.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "many_symbols"),
    "v2": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    return sum(1 << i for i, name in enumerate(RULES) if name in POLICIES[policy])


def _from(items: Column, start: int) -> Column:
    return F.slice(items, F.lit(start), F.size(items))


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of every window of three words."""
    pairs = F.zip_with(words, _from(words, 2), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, _from(words, 3), lambda ab, c: F.xxhash64(ab, c))
    return F.slice(triples, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))


def _repeated_at(windows: Column) -> Column:
    """Positions of the windows that occur twice or more, in order.

    ``windows`` is sorted by hash and position, so equal windows are
    neighbours: each of two neighbours with one hash is a repeated window.
    """
    both = F.flatten(
        F.zip_with(
            windows,
            _from(windows, 2),
            lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"])).otherwise(F.array().cast("array<int>")),
        )
    )
    return F.sort_array(F.array_distinct(both))


def measurements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the numbers that the rules judge, for every row.

    Words are runs without ASCII white space. ``word_chars`` counts code
    points in words, ``n_symbols`` the characters ``# * $ % & | < >``,
    ``n_capitals`` A-Z, ``n_lines`` lines that hold a word, ``n_dup_lines``
    those equal to an earlier line, and ``n_repeat_words`` the words inside
    three-word windows found twice or more in the text. A null text measures
    as an empty one.
    """
    base = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    split = base.select(
        "doc_id",
        F.array_remove(F.split("text", _SPACE), "").alias("words"),
        lines.alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count("text", F.lit(r"[A-Z]")).alias("n_capitals"),
    )
    hashed = split.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        "n_capitals",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _window_hashes(F.col("words")).alias("windows"),
    )
    # Only texts with a repeated window pay for sorting windows with their positions.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    ordered = hashed.withColumn("windows", F.when(repeats, F.sort_array(placed)))
    found = ordered.withColumn("at", _repeated_at(F.col("windows"))).drop("windows")
    # A window adds three words, or as many as it lies behind the one before it.
    added = F.zip_with("at", _from(F.col("at"), 2), lambda p, q: F.least(F.lit(3), F.coalesce(q - p, F.lit(3))))
    total = F.aggregate(added, F.lit(0), lambda a, x: a + x)
    counts = found.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("at")
    return counts.select("doc_id", *[F.col(c).cast("long").alias(c) for c in counts.columns[1:]])


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of every document and ``failures``, one bit for each rule it fails.

    Every rule is evaluated once. Policies can be changed, compared and
    ablated on the stored ledger without reading a text again.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measurements(docs, id_col, text_col).withColumn("failures", failures.cast("long"))


def fails(policy: str) -> Column:
    """Whether a row of the ledger fails a rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablations(ledger: DataFrame) -> DataFrame:
    """For each policy and rule: documents that fail it, and that fail it alone.

    ``n_failed_alone`` is what the policy would keep in addition without the
    rule. Documents are first counted by their failure bits, so only as many
    rows as there are combinations of rules are compared with policies.
    """
    patterns = ledger.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    judged = [
        F.struct(F.lit(p).alias("policy"), F.lit(rule).alias("rule"), F.lit(1 << i).alias("bit"), F.lit(policy_mask(p)).alias("mask"))
        for p, names in POLICIES.items()
        for i, rule in enumerate(RULES)
        if rule in names
    ]
    under = F.col("failures").bitwiseAND(F.col("mask"))
    return (
        patterns.select("failures", "n", F.inline(F.array(*judged)))
        .groupBy("policy", "rule")
        .agg(
            F.sum(F.when(under.bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(under == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
        )
    )
