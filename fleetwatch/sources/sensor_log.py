"""Parsing the headerless, white-space separated sensor log.

A line holds up to 26 tokens: ``unit_id``, ``cycle``, three settings and 21
sensors. Tokens are maximal runs of characters other than ASCII white space,
so tabs, repeated or trailing spaces and a trailing carriage return all parse
alike, while a no-break space stays part of its token. The whole parse is a
projection of built-in expressions over the line column: no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch import schema
from fleetwatch.operators.ordering import number_rows

MAX_FIELDS = len(schema.LOG_FIELDS)  # 26
MIN_FIELDS = 2
# Separators: space, tab, LF, CR, VT and FF. A token is a run of anything else.
WHITE = r"[ \t\n\r\x0B\f]"
TOKEN_PATTERN = r"[^ \t\n\r\x0B\f]+"
# A measured value: a decimal number in plain or exponent form, or a missing-value token.
# Quantifiers are possessive: a token never needs to give characters back, and
# no backtracking keeps matching linear in the line length.
VALUE_PATTERN = r"(?:[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|NA|NaN|nan)"
INTEGER_PATTERN = r"[+-]?+[0-9]++"
# A whole acceptable line: two integers, then measured values.
LINE_PATTERN = rf"^{WHITE}*+{INTEGER_PATTERN}{WHITE}++{INTEGER_PATTERN}(?:{WHITE}++{VALUE_PATTERN})*+{WHITE}*+\z"
# Tokens that stand for a missing value.
MISSING_TOKENS = ("NA", "NaN", "nan")

REASONS = ("too_many_fields", "too_few_fields", "bad_value", "existing_key", "superseded")


def tokens(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def _measure_value(tok: Column) -> Column:
    return F.when(tok.isin(*MISSING_TOKENS), F.lit(None).cast("double")).otherwise(tok.try_cast("double"))


def reject_reason(line: Column) -> Column:
    """Why a line cannot be parsed, or NULL (also for a blank line).

    Validation matches the whole line against one pattern instead of testing
    26 tokens one by one, so a filter on the reason stays a few regular
    expression evaluations per line.
    """
    n = F.regexp_count(line, F.lit(TOKEN_PATTERN))
    unit_tok = F.regexp_extract(line, rf"^{WHITE}*({TOKEN_PATTERN})", 1)
    cycle_tok = F.regexp_extract(line, rf"^{WHITE}*{TOKEN_PATTERN}{WHITE}+({TOKEN_PATTERN})", 1)
    in_range = unit_tok.try_cast("long").isNotNull() & cycle_tok.try_cast("int").isNotNull()
    return (
        F.when(n == 0, F.lit(None).cast("string"))
        .when(n > MAX_FIELDS, F.lit("too_many_fields"))
        .when(n < MIN_FIELDS, F.lit("too_few_fields"))
        .when(~(line.rlike(LINE_PATTERN) & in_range), F.lit("bad_value"))
    )


def tokenize(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``_tokens``, ``_n_tokens`` and ``reject_reason`` (NULL when the line parses).

    Blank lines have ``_n_tokens`` 0 and no reason.
    """
    return (
        lines.withColumn("_tokens", tokens(F.col(line_col)))
        .withColumn("_n_tokens", F.size("_tokens"))
        .withColumn("reject_reason", reject_reason(F.col(line_col)))
    )


def parsed_fields(prefix_cols: list[str]) -> list[Column]:
    """Projection of a tokenized frame onto ``prefix_cols`` and the 26 typed fields."""
    tok = [F.get(F.col("_tokens"), i) for i in range(MAX_FIELDS)]
    return [
        *[F.col(c) for c in prefix_cols],
        tok[0].try_cast("long").alias("unit_id"),
        tok[1].try_cast("int").alias("cycle"),
        *[_measure_value(t).alias(name) for t, name in zip(tok[2:], schema.MEASURES)],
    ]


def parse_sensor_log(log_lines: DataFrame) -> DataFrame:
    """Accepted lines as ``line_id`` plus the 26 fields; blank and rejected lines dropped.

    Missing trailing fields are NULL; ``NA``, ``NaN`` and ``nan`` mean NULL.
    """
    tk = tokenize(log_lines)
    accepted = tk.where((F.col("_n_tokens") > 0) & F.col("reject_reason").isNull())
    return accepted.select(*parsed_fields(["line_id"]))


def read_sensor_log(spark: SparkSession, path: str) -> DataFrame:
    """Read landed text files into the ``log_lines`` shape, one row per line.

    ``line_id`` numbers all lines of the read from 1 in file order and
    ``line_no`` counts from 1 within each file. The text source reads the
    splits of a file in order, so monotonically increasing ids follow the
    file's line order; a distributed row number turns them into dense ids.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    numbered = number_rows(raw, ["source_file", "_pos"], "line_id")
    first = numbered.groupBy("source_file").agg(F.min("line_id").alias("_first"))
    return numbered.join(first, "source_file").select(
        "line_id",
        "source_file",
        (F.col("line_id") - F.col("_first") + F.lit(1)).cast("int").alias("line_no"),
        "line",
        F.localtimestamp().alias("received_at"),
    )
