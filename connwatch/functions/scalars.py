"""Scalar column functions, all built from Spark's own expressions.

Nothing here runs Python per row: each function returns a ``Column`` that
Spark compiles into the surrounding stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal or scientific number with an optional sign, or NaN / [-]Infinity in any case.
NUMBER_PATTERN = r"(?i)^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|-?infinity|nan)$"
# The usual spelling of a number, which needs no trimming.
PLAIN_NUMBER = r"^-?[0-9]++(?:\.[0-9]++)?+$"
# Several of these, between commas.
PLAIN_NUMBERS = r"^(?:-?[0-9]++(?:\.[0-9]++)?+(?:,(?!$)|$))++$"
# The white-space characters trimmed from both ends of message text.
SPACE_CHARS = " \t\n\r\f\u000b"
# An ISO-8601 date-time; the zone part is optional.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|z|[+-][0-9]{2}:?[0-9]{2})?$"
)
ZONE_PATTERN = r"(Z|z|[+-][0-9]{2}:?[0-9]{2})$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(SPACE_CHARS))


def parse_number(text: Column) -> Column:
    """Read message text as a double, never failing.

    Surrounding white space is ignored. A decimal or scientific number with an
    optional sign is read as such; ``NaN`` and ``[-]Infinity`` in any case
    give NaN and the infinities. Anything else (empty text, ``x``, ``n/a``,
    ``1,5``, ``1.5d``, ``inf``, ``+Infinity``) is null.
    """
    t = strip_space(text)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double")).when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_numbers(texts: Column) -> Column:
    """``parse_number`` of each text in an array; where all are spelt as usual, one look at them together is enough."""
    plain = F.concat_ws(",", texts).rlike(PLAIN_NUMBERS)
    return F.when(plain, texts.try_cast("array<double>")).otherwise(F.transform(texts, parse_number))


def parse_event_time(text: Column) -> Column:
    """Read an ISO-8601 time; a time with no zone is taken as UTC, other text is null."""
    t = strip_space(text)
    zoned = F.when(t.rlike(ZONE_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def is_finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def hash_bucket(text: Column, seed: int = 42, buckets: int = 100) -> Column:
    """A portable hash bucket: the first 8 hex digits of md5('<seed>:' || text) mod ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def split_side(text: Column, seed: int = 42, train_fraction: float = 0.7) -> Column:
    """'train' or 'test' by a seeded hash of an id, the same on every run and partitioning."""
    return F.when(hash_bucket(text, seed) < F.lit(round(100 * train_fraction, 9)), "train").otherwise("test")


def stable_id(*parts: Column) -> Column:
    """A UUID-shaped id derived from the given identity columns (not from features).

    The same inputs give the same id on every run, so an import rerun keys
    its rows as before; distinct inputs give distinct ids.
    """
    h = F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def alert_text(record_id: Column, attack_type: Column) -> Column:
    """The alert message: 'Id: <id>', a newline, then 'Attack type: <name>'."""
    return F.concat(F.lit("Id: "), record_id.cast("string"), F.lit("\nAttack type: "), attack_type)


def label_class(label: Column) -> Column:
    """'normal' for code 0, 'anomaly' for any other number, 'reject' for null or NaN."""
    return (
        F.when(label.isNull() | F.isnan(label), "reject")
        .when(label == F.lit(0.0), "normal")
        .otherwise("anomaly")
    )


def compute_once(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct``, computed once per row.

    The struct is expanded through a one-element ``inline`` generator. A
    generator is a barrier for the optimizer: expressions that use its output
    are not inlined into it, and a filter on its output is not rewritten in
    terms of the columns underneath. So an expensive expression (a JSON
    parse, 38 number parses) runs once per row however often later columns
    refer to it, and a row-wide condition over dozens of columns reaches the
    optimizer's constraint inference as one column instead of an expression
    whose every column may be an alias.
    """
    return df.select("*", F.inline(F.array(struct)))


def filter_once(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows where ``condition`` holds, evaluating it once as a generated flag."""
    return compute_once(df, F.struct(condition.alias("_keep"))).where(F.col("_keep")).drop("_keep")
