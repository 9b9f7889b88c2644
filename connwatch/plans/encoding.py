"""Feature encoding and selection reports over the labelled export.

Clean rows (a whole label of at least 0, present categories, finite
numbers) are what every model trains on. The standalone encodings here are
fitted on all clean rows (or, for the vocabulary, on all rows); the training
jobs fit on their training side instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch.functions.scalars import filter_once
from connwatch.operators import chisq
from connwatch.operators.features import as_array, fit_encoding, string_index_table
from connwatch.operators.parallel import spread
from connwatch.operators.records import all_finite, clean_rows
from connwatch.schema import CATEGORICAL, FEATURES, LABEL, NUMERIC
from connwatch.sources import Tables

_NUMERIC_FINITE_SQL = " AND ".join(f"isfinite({c})" for c in NUMERIC)
_CLEAN_SQL = (
    "SELECT * FROM conn_records WHERE isfinite(xattack) AND xattack >= 0 AND xattack = floor(xattack) AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in CATEGORICAL)
    + " AND "
    + _NUMERIC_FINITE_SQL
)


def _vocabulary_sql(source: str) -> str:
    stacked = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM {source}" for c in CATEGORICAL
    )
    return f"""
SELECT column_name, value, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS idx
FROM (SELECT column_name, value, count(*) AS frequency FROM ({stacked}) WHERE value IS NOT NULL GROUP BY 1, 2)
"""


STRING_INDEX_SQL = _vocabulary_sql("conn_records")

ONE_HOT_SQL = f"""
WITH voc AS ({STRING_INDEX_SQL}),
n AS (SELECT column_name, count(*) AS n FROM voc GROUP BY 1),
s AS ({" UNION ALL ".join(f"SELECT record_id, '{c}' AS column_name, {c} AS value FROM conn_records" for c in CATEGORICAL)})
SELECT s.record_id, s.column_name, CAST(n.n - 1 AS INTEGER) AS size,
       CASE WHEN voc.idx = n.n - 1 THEN NULL ELSE voc.idx END AS slot
FROM s JOIN voc ON s.column_name = voc.column_name AND s.value = voc.value
JOIN n ON s.column_name = n.column_name
"""

ASSEMBLE_VECTOR_SQL = f"""
SELECT record_id, [{", ".join(NUMERIC)}]::DOUBLE[] AS features
FROM conn_records WHERE {_NUMERIC_FINITE_SQL}
"""


def _encoded_sql(one_hot: bool) -> str:
    parts = []
    joins = []
    for c in FEATURES:
        if c in CATEGORICAL:
            a = f"v_{c}"
            joins.append(
                f"JOIN voc {a} ON {a}.column_name = '{c}' AND {a}.value = c.{c} "
                f"JOIN n n_{c} ON n_{c}.column_name = '{c}'"
            )
            if one_hot:
                parts.append(
                    f"list_transform(range(n_{c}.n - 1), lambda i: CASE WHEN i = {a}.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[]"
                )
            else:
                parts.append(f"[CAST({a}.idx AS DOUBLE)]")
        else:
            parts.append(f"[c.{c}]::DOUBLE[]")
    return f"""
WITH clean AS ({_CLEAN_SQL}),
voc AS ({_vocabulary_sql("clean")}),
n AS (SELECT column_name, count(*) AS n FROM voc GROUP BY 1)
SELECT c.record_id, c.xattack AS label, {" || ".join(parts)} AS features
FROM clean c {" ".join(joins)}
"""


ONEHOT_FEATURES_SQL = _encoded_sql(True)
INDEX_FEATURES_SQL = _encoded_sql(False)


def _named_sql() -> str:
    groups = []
    for g, c in enumerate(FEATURES):
        if c in CATEGORICAL:
            groups.append(
                f"SELECT {g} AS grp, v.idx AS sub, '{c}-' || v.value AS name FROM voc v JOIN n ON n.column_name = "
                f"v.column_name WHERE v.column_name = '{c}' AND v.idx < n.n - 1"
            )
        else:
            groups.append(f"SELECT {g} AS grp, 0 AS sub, '{c}' AS name")
    return f"""
WITH clean AS ({_CLEAN_SQL}),
voc AS ({_vocabulary_sql("clean")}),
n AS (SELECT column_name, count(*) AS n FROM voc GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY grp, sub) - 1 AS INTEGER) AS slot, name
FROM ({" UNION ALL ".join(groups)})
"""


NAMED_FEATURES_SQL = _named_sql()

FEATURE_CARDINALITY_EXACT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"CAST(count(DISTINCT {c}) AS DOUBLE) AS approx_distinct FROM conn_records"
    for c in FEATURES + [LABEL]
)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = Tables(spark, tables_dir).conn_records()
    return spread(clean_rows(export), export)


def string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category vocabulary: (column_name, value, frequency, idx), most frequent first."""
    return string_index_table(Tables(spark, tables_dir).conn_records()).select(
        "column_name", "value", "frequency", "idx"
    )


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's one-hot slot per categorical column (null for the all-zero last value).

    The vocabulary is small next to the records (one row per distinct value),
    so the join lets Spark broadcast it when its measured size allows.
    """
    df = Tables(spark, tables_dir).conn_records()
    voc = string_index_table(df)
    sizes = voc.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    voc = voc.join(sizes, "column_name")
    stacked = df.select(
        "record_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORICAL]))
        .alias("s"),
    ).select("record_id", "s.column_name", "s.value")
    joined = stacked.join(voc, ["column_name", "value"])
    return joined.select(
        "record_id",
        "column_name",
        (F.col("n") - 1).cast("int").alias("size"),
        F.when(F.col("idx") == F.col("n") - 1, F.lit(None)).otherwise(F.col("idx")).cast("int").alias("slot"),
    )


def assemble_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 38 numeric features as one unscaled vector, for rows where all are finite."""
    df = Tables(spark, tables_dir).conn_records()
    return filter_once(df, all_finite(NUMERIC)).select("record_id", F.array(*[F.col(c) for c in NUMERIC]).alias("features"))


def _encoded(spark: SparkSession, tables_dir: str, one_hot_slots: bool) -> DataFrame:
    clean = _clean(spark, tables_dir)
    enc = fit_encoding(clean, one_hot=one_hot_slots, unseen="error")
    out = enc.transform(clean).select("record_id", F.col(LABEL).alias("label"), "features")
    return as_array(out)


def onehot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's feature vector: one-hot categories in place, numbers passed through."""
    return _encoded(spark, tables_dir, True)


def index_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A compact vector: one slot per feature, categories replaced by their index."""
    return _encoded(spark, tables_dir, False)


def named_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per slot of the one-hot feature vector."""
    enc = fit_encoding(_clean(spark, tables_dir), one_hot=True, unseen="error")
    return enc.slot_table(spark)


def chi_square_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square statistic, degrees of freedom and p-value of every slot against the label."""
    clean = _clean(spark, tables_dir).withColumn("label", F.col(LABEL))
    enc = fit_encoding(clean, one_hot=True, unseen="error")
    return chisq.chi_square_scores(clean, enc, "label")


def chi_square_select(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best slots by chi-square, sliced out of each clean row's vector."""
    clean = _clean(spark, tables_dir).withColumn("label", F.col(LABEL))
    enc = fit_encoding(clean, one_hot=True, unseen="error")
    kept = chisq.kept_slots(spark, chisq.chi_square_scores(clean, enc, "label"), k)
    encoded = enc.transform(clean)
    return chisq.select_slots(encoded, kept).select("record_id", "label", "selected")


def feature_cardinality_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per feature and the label: exact null count and a HyperLogLog distinct estimate.

    The columns are stacked into (column_name, value hash) and aggregated by
    column: each task keeps one fixed-size sketch per column and the shuffle
    merges at most one sketch per column per task, whatever the number of
    distinct values. Doubles are normalised first so that -0.0 and 0.0 are one
    value and every NaN is the same value; text is hashed exactly.
    """
    df = Tables(spark, tables_dir).conn_records()
    cols = FEATURES + [LABEL]
    cells = []
    for c in cols:
        v = F.col(c)
        if c not in CATEGORICAL:
            v = F.when(v == 0, F.lit(0.0)).when(F.isnan(v), F.lit(float("nan"))).otherwise(v)
        cells.append(
            F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("is_null"),
                     F.when(F.col(c).isNotNull(), F.xxhash64(v)).alias("h"))
        )
    stacked = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    return stacked.groupBy("column_name").agg(
        F.count_if("is_null").cast("bigint").alias("nulls"),
        F.approx_count_distinct("h", rsd).cast("double").alias("approx_distinct"),
    )
