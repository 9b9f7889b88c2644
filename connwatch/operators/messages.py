"""Stream messages: decode the envelope payload, cast numbers and validate.

All three steps are column expressions over the envelope, so they run the
same way on a batch DataFrame and on a stream, inside one projection.

* ``decode``: the UTF-8 JSON payload becomes the message fields as text.
  Names match exactly, missing fields and JSON null give null, extra fields
  are ignored and a bare number keeps its JSON text. A null, empty or
  non-object payload is corrupt, and then every field is null.
* ``cast_numbers``: the 38 numeric fields become doubles, bad text null.
* ``validate``: the first failing rule names the reason a message is
  quarantined: corrupt, missing_id, bad_number, missing_category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from connwatch.functions.scalars import compute_once, parse_event_time, parse_numbers, strip_space
from connwatch.operators.records import all_finite
from connwatch.schema import CATEGORICAL, MESSAGE_SCHEMA, NUMERIC

# A payload is read as the only element of an array, so that text after the object makes it corrupt.
_PARSE_SCHEMA = T.ArrayType(MESSAGE_SCHEMA)
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# A bare number after the colon of a field, and, from one such number to the next, all that stands between: strings
# as a whole, so that numbers in them don't count, and anything else.
_BARE = r'"\s*:\s*-?[0-9]'
_UP_TO_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-(?![0-9]))*+)'
    r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])')


def quote_numbers(json: Column) -> Column:
    """JSON text with its bare numbers as strings, spelt as they were sent (a parser would turn 1.50 into 1.5)."""
    return F.when(json.rlike(_BARE), F.regexp_replace(json, _UP_TO_NUMBER, '$1"$2"')).otherwise(json)


def payload_text(value: Column) -> Column:
    """The payload as UTF-8 text (binary values are decoded, text passes through)."""
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(value.cast("string"))


def decode(envelopes: DataFrame, value: str = "value", keep_raw: bool = False) -> DataFrame:
    """Envelope columns, ``is_corrupt``, ``id``, ``trans_time`` and the 41 features as text.

    With ``keep_raw`` the payload text is kept as ``raw_value``.
    """
    text = payload_text(F.col(value))
    parsed = F.from_json(F.concat(F.lit("["), quote_numbers(text), F.lit("]")), _PARSE_SCHEMA, _PARSE_OPTIONS)
    # Trimming goes through the whole payload, so it is left to those that need it.
    ends = [F.startswith(t, F.lit("{")) & F.endswith(t, F.lit("}")) for t in (text, strip_space(text))]
    braced = F.when(ends[0], True).otherwise(ends[1])
    df = compute_once(envelopes, F.struct(text.alias("_text"), braced.alias("_braced"), parsed.alias("_all")))
    one = F.when(F.col("_braced") & (F.size("_all") == 1), F.element_at("_all", 1))
    df = df.withColumn("_m", one).withColumn("is_corrupt", F.col("_m").isNull())
    fields = [F.col(f"_m.{f.name}").alias(f.name) for f in MESSAGE_SCHEMA.fields]
    keep = [c for c in envelopes.columns if c not in (value,)]
    raw = [F.col("_text").alias("raw_value")] if keep_raw else []
    out = df.select(*keep, *raw, "is_corrupt", *fields)
    return out.withColumn("trans_time", parse_event_time(F.col("trans_time")))


def cast_numbers(decoded: DataFrame) -> DataFrame:
    """Replace the numeric text fields by doubles (trimmed; bad text is null).

    One expression goes through an array of them: 38 copies of it make a method too long to be compiled.
    """
    parsed = compute_once(decoded, F.struct(parse_numbers(F.array(*NUMERIC)).alias("_numbers")))
    cols = [F.col("_numbers")[NUMERIC.index(c)].alias(c) if c in NUMERIC else F.col(c) for c in decoded.columns]
    return parsed.select(*cols)


def reject_reason() -> Column:
    """The first rule a decoded and cast message breaks, or null when it is valid."""
    bad_number = ~all_finite(NUMERIC)
    missing_cat = F.lit(False)
    for c in CATEGORICAL:
        missing_cat = missing_cat | F.col(c).isNull()
    return (
        F.when(F.col("is_corrupt"), "corrupt")
        .when(F.col("id").isNull() | (F.length(strip_space(F.col("id"))) == 0), "missing_id")
        .when(bad_number, "bad_number")
        .when(missing_cat, "missing_category")
    )


def prepare(envelopes: DataFrame, keep_raw: bool = True) -> DataFrame:
    """Decode, cast and judge each envelope: adds ``event_time`` and ``reason``.

    ``event_time`` is the message's own time, else the envelope time.
    """
    df = cast_numbers(decode(envelopes, keep_raw=keep_raw))
    return compute_once(
        df,
        F.struct(
            F.coalesce(F.col("trans_time"), F.col("timestamp")).alias("event_time"),
            reject_reason().alias("reason"),
        ),
    )
