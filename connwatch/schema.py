"""Column lists and schemas of the connection-record data model.

Every connection record carries the same 41 features, in this declared order,
followed in labelled data by the attack code ``xattack`` (0 is normal). The
order matters: feature vectors are assembled in it, whatever order a caller
passes columns in.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 41 connection features, in declared order (the KDD Cup 1999 feature set).
FEATURES = [
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes",
    "land", "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in",
    "num_compromised", "root_shell", "su_attempted", "num_root",
    "num_file_creations", "num_shells", "num_access_files", "num_outbound_cmds",
    "is_host_login", "is_guest_login", "count", "srv_count", "serror_rate",
    "srv_serror_rate", "rerror_rate", "srv_rerror_rate", "same_srv_rate",
    "diff_srv_rate", "srv_diff_host_rate", "dst_host_count",
    "dst_host_srv_count", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate",
    "dst_host_serror_rate", "dst_host_srv_serror_rate", "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate",
]

# The three categorical features; every other feature is a double.
CATEGORICAL = ["protocol_type", "service", "flag"]
NUMERIC = [c for c in FEATURES if c not in CATEGORICAL]

LABEL = "xattack"
NORMAL_CODE = 0.0

# Columns of the labelled export ahead of the features.
EXPORT_KEYS = ["record_id", "import_name", "line_no"]

# Envelope columns of a message-bus record.
ENVELOPE = ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value"]


def feature_fields(categorical_type: T.DataType = T.StringType(),
                   numeric_type: T.DataType = T.DoubleType()) -> list[T.StructField]:
    return [
        T.StructField(c, categorical_type if c in CATEGORICAL else numeric_type, True)
        for c in FEATURES
    ]


# The labelled CSV the import reads: 41 features then the label, bound by position.
CSV_SCHEMA = T.StructType(feature_fields() + [T.StructField(LABEL, T.DoubleType(), True)])

# The stored labelled export: a row number, the source file and line, then the CSV columns.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("import_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
    + list(CSV_SCHEMA.fields)
)

# A stream message: key fields and every feature as text, no label.
MESSAGE_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType(), True), T.StructField("trans_time", T.StringType(), True)]
    + feature_fields(T.StringType(), T.StringType())
)

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# A stored record of the keyed normal and anomaly tables, as written.
STORED_SCHEMA = T.StructType(
    [
        T.StructField("write_seq", T.LongType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("id", T.StringType(), True),
        T.StructField("trans_time", T.TimestampType(), True),
    ]
    + feature_fields()
    + [
        T.StructField(LABEL, T.DoubleType(), True),
        T.StructField("label_source", T.StringType(), True),
        T.StructField("model_version", T.StringType(), True),
        T.StructField("written_at", T.TimestampType(), True),
    ]
)

STORE_KEY = ["id", "trans_time"]


def resolve_column(columns: list[str], name: str) -> str:
    """Return the column among ``columns`` that ``name`` names, ignoring case."""
    for c in columns:
        if c.lower() == name.lower():
            return c
    raise KeyError(f"no column {name!r} among {columns}")


# Columns of a resolved keyed-table row, as the readers of the tables see them.
KEYED_COLUMNS = ["id", "trans_time", "table_name", "write_seq"] + FEATURES + [
    LABEL, "label_source", "model_version", "written_at"
]
