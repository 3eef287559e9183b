"""Typed loading of raw extracts.

Message extracts arrive as Parquet tables or as large CSV exports. Both are
read with a declared schema (never inferred). CSV fields are read as text
first and timestamps are parsed with ``try_to_timestamp``, so a malformed
value becomes null instead of failing a multi-gigabyte load. The optional
lower time bound is a plain predicate that reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from parlastat.period import ts_literal
from parlastat.sources.delimited import read_records, without_header

MESSAGE_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("session_id", StringType()),
    StructField("creation_time", TimestampNTZType()),
    StructField("session_creation_time", TimestampNTZType()),
    StructField("msg_from", StringType()),
    StructField("message_type", StringType()),
    StructField("message", StringType()),
    StructField("rule_name", StringType()),
    StructField("topic_path", StringType()),
    StructField("original_user_message", StringType()),
    StructField("comprehension_type", StringType()),
])

TIMESTAMP_FORMATS = ["yyyy-MM-dd HH:mm:ss.SSSSSS", "yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd HH:mm:ss",
                     "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "yyyy-MM-dd'T'HH:mm:ss"]


def _parse_ts(c):
    parsed = [F.try_to_timestamp(c, F.lit(fmt)) for fmt in TIMESTAMP_FORMATS]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   multi_line: bool = False) -> DataFrame:
    """Reads a CSV export with ``schema``: text first, then typed columns; bad timestamps become null.

    Exports with line breaks inside texts need ``multi_line``; large files are read by many tasks in either case.
    """
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields])
    options = {"sep": sep, "escape": '"', "mode": "PERMISSIVE"}
    if multi_line:
        fields = F.from_csv("record", text_schema.toDDL(), {**options, "multiLine": "true"})
        raw = without_header(read_records(spark, path)).select(fields.alias("fields")).select("fields.*")
    else:
        raw = spark.read.schema(text_schema).options(header="true", **options).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampNTZType):
            c = _parse_ts(c)
        elif not isinstance(f.dataType, StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def load_message_extract(spark: SparkSession, path: str, since: str | None = None, fmt: str = "parquet",
                         sep: str = ",", multi_line: bool = False) -> DataFrame:
    """All message rows with ``creation_time >= since`` (every row when ``since`` is None), typed."""
    if fmt == "csv":
        df = read_csv_typed(spark, path, MESSAGE_SCHEMA, sep, multi_line)
    else:
        df = spark.read.parquet(path).select(
            *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields])
    return since_time(df, since)


# A record runs to the next line break outside quotes, a field to the next separator outside quotes.
EXPORT_RECORD = r'(?:[^"\n]++|"[^"]*+")++'
EXPORT_FIELD = r'{0}((?:[^"{0}]++|"[^"]*+")*+)'
EXPORT_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def record_fields(record: Column, sep: str) -> Column:
    """The fields of a record as they stand there, quotes included."""
    # The separator put before a record gives its first field the same shape as the others.
    return F.regexp_extract_all(F.concat(F.lit(sep), record), F.lit(EXPORT_FIELD.format(sep)), 1)


def field_value(raw: Column) -> Column:
    """A field without its quotes; null if nothing is left."""
    quoted = F.replace(F.regexp_replace(raw, r'^"|"\z', ""), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(raw.startswith('"'), quoted).otherwise(raw), F.lit(""))


def parse_message_exports(exports: DataFrame) -> DataFrame:
    """The message records of delimited files held whole in column ``content``, typed.

    Each file's first line names its columns, in any order. Quoted values may hold commas, line breaks and
    doubled quotes. Empty fields, missing columns and times that don't exist or are written in another way
    become null.
    """
    records = exports.select(F.regexp_extract_all("content", F.lit(EXPORT_RECORD), 0).alias("records"))
    header = F.transform(record_fields(F.try_element_at("records", F.lit(1)), ","), field_value)
    rows = (records.select(header.alias("header"), F.explode(F.slice("records", 2, 2**31 - 1)).alias("record"))
            .select("header", record_fields(F.col("record"), ",").alias("fields")))

    def column(f: StructField):
        place = F.nullif(F.array_position("header", F.lit(f.name)), F.lit(0))
        c = field_value(F.try_element_at("fields", place.cast("int")))
        if isinstance(f.dataType, TimestampNTZType):
            c = F.when(c.rlike(EXPORT_TIME), c).try_cast(f.dataType)
        return c.alias(f.name)

    return rows.select(*[column(f) for f in MESSAGE_SCHEMA.fields])


def since_time(df: DataFrame, since: str | None) -> DataFrame:
    """Rows with ``creation_time`` at or after ``since``; every row when it is None."""
    return df if since is None else df.where(F.col("creation_time") >= ts_literal(_as_datetime(since)))


def _as_datetime(value: str):
    import datetime as dt
    text = value.strip()
    return dt.datetime.fromisoformat(text) if len(text) > 10 else dt.datetime.fromisoformat(text + "T00:00:00")


def store_message_extract(df: DataFrame, path: str) -> DataFrame:
    """Writes the typed extract partitioned by month of ``creation_time`` (dynamic overwrite).

    Returns the table as stored.
    """
    (df.withColumn("month", F.date_format(F.col("creation_time"), "yyyy-MM"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))
    stored = StructType([*MESSAGE_SCHEMA.fields, StructField("month", StringType())])
    return df.sparkSession.read.schema(stored).parquet(path).drop("month")
