"""Column names and Spark types of the reading tables at each stage."""

from __future__ import annotations

from pyspark.sql import types as T

BATCH = "batch_id"
SENSOR = "sensor_id"
TIMESTAMP = "timestamp"
READING_TYPE = "reading_type"
VALUE = "value"
BATTERY = "battery_level"

# Columns a reading needs to be usable; a missing battery level is tolerated.
CRITICAL_COLUMNS = (SENSOR, TIMESTAMP, READING_TYPE, VALUE)

# Column names a landing file must carry to pass the ingest gate.
REQUIRED_COLUMNS = (SENSOR, TIMESTAMP, READING_TYPE, VALUE, BATTERY)

# A series is the time-ordered readings of one sensor and reading type.
SERIES = (SENSOR, READING_TYPE)

RAW_SCHEMA = T.StructType(
    [
        T.StructField(BATCH, T.StringType()),
        T.StructField(SENSOR, T.StringType()),
        T.StructField(TIMESTAMP, T.StringType()),
        T.StructField(READING_TYPE, T.StringType()),
        T.StructField(VALUE, T.DoubleType()),
        T.StructField(BATTERY, T.DoubleType()),
        T.StructField("fw_version", T.StringType()),
        T.StructField("msg_seq", T.LongType()),
        T.StructField("rssi", T.IntegerType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

# Order of the transformed (enriched) stage.
ENRICHED_COLUMNS = (
    BATCH,
    SENSOR,
    TIMESTAMP,
    READING_TYPE,
    VALUE,
    BATTERY,
    "fw_version",
    "msg_seq",
    "rssi",
    "is_outlier",
    "date",
    "daily_avg_value",
    "7d_rolling_avg",
    "normalized_value",
    "timestamp_iso",
)

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField(BATCH, T.StringType()),
        T.StructField(SENSOR, T.StringType()),
        T.StructField(TIMESTAMP, T.TimestampType()),
        T.StructField(READING_TYPE, T.StringType()),
        T.StructField(VALUE, T.DoubleType()),
        T.StructField(BATTERY, T.DoubleType()),
        T.StructField("fw_version", T.StringType()),
        T.StructField("msg_seq", T.LongType()),
        T.StructField("rssi", T.IntegerType()),
        T.StructField("is_outlier", T.BooleanType()),
        T.StructField("date", T.DateType()),
        T.StructField("daily_avg_value", T.DoubleType()),
        T.StructField("7d_rolling_avg", T.DoubleType()),
        T.StructField("normalized_value", T.DoubleType()),
        T.StructField("timestamp_iso", T.StringType()),
    ]
)

# Logical types the quality stage requires of the transformed stage.
EXPECTED_LOGICAL_TYPES = (
    (SENSOR, "text"),
    ("timestamp_iso", "text"),
    (VALUE, "real"),
    (READING_TYPE, "text"),
    (BATTERY, "real"),
)

# Logical types the landing check requires of a raw file (timestamp is raw text).
LANDING_LOGICAL_TYPES = (
    (SENSOR, "text"),
    (TIMESTAMP, "text"),
    (READING_TYPE, "text"),
    (VALUE, "real"),
    (BATTERY, "real"),
)


def logical_type(data_type: T.DataType) -> str:
    """Logical name of a Spark type: text, real, integer, or its own simple name."""
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return "real"
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return "integer"
    return data_type.simpleString().lower()


# Logical names of Parquet physical types as landing footers list them.
PHYSICAL_TO_LOGICAL = {
    "string": "text",
    "double": "real",
    "float": "real",
    "int32": "integer",
    "int64": "integer",
}
