"""Reading catalogue exports as they arrive: delimited text files, one per snapshot.

The bot's intent catalogue is exported by hand as tab- (or semicolon-)
separated files. Files come in UTF-8, with or without a byte-order mark, or
in Latin-1; headers may carry stray spaces, quotes or a BOM; a reply text may
span lines; a row with more fields than the header is damaged and skipped;
short rows are padded with nulls; an empty field is null, while text such as
``NA`` stays text.

``read_catalog_exports`` turns a set of such files into the catalogue table
the catalogue jobs read (``snapshot, row_no, id, name, topic, topic_path,
active, bot_says``). The encoding of each file is found by a distributed
check of its lines, each file is parsed by Spark's CSV reader in that
encoding, and header names are mapped to the standard columns through alias
lists. Only file names, their encoding flags and header rows reach the
driver. Exports are small (one row per intent), so each parsed file is kept
once in the checkpoint folder for the several jobs that read it.

``parse_exports`` reads exports that a table holds whole, one file per row, without any work on
the driver.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlastat.session import materialize
from parlastat.sources.extracts import EXPORT_RECORD, field_value, record_fields

# Standard column -> accepted header names, compared after cleaning and lower-casing.
CATALOG_ALIASES = {
    "id": ["id", "intent id", "intent_id"],
    "name": ["name", "intent name", "rule name", "nombre"],
    "topic": ["topic", "tema"],
    "topic_path": ["topic path", "topic_path", "path"],
    "active": ["active", "activo", "enabled"],
    "bot_says": ["bot says", "bot_says", "reply", "respuesta"],
}
REQUIRED = ["id", "name", "topic", "topic_path"]
# Absent optional columns: every intent is active, and a missing reply is null.
DEFAULTS = {"active": "true", "bot_says": None}
STANDARD = ["id", "name", "topic", "topic_path", "active", "bot_says"]

_RAW = "_raw_record"
_POSITION_BITS = (1 << 33) - 1


def clean_header(name: str) -> str:
    """Header text without surrounding spaces, byte-order marks or quotes."""
    return name.replace("\ufeff", "").replace('"', "").replace("'", "").strip()


def conform_columns(df: DataFrame, aliases: dict[str, list[str]] = CATALOG_ALIASES,
                    required: list[str] = REQUIRED, defaults: dict[str, str | None] = DEFAULTS,
                    keep: list[str] = ()) -> DataFrame:
    """Selects ``keep`` and the standard columns, each from the first present alias (case-insensitive).

    A missing required column is an error naming it; a missing optional one
    takes its default.
    """
    present = {c.lower(): c for c in df.columns if c not in keep}
    cols, missing = [F.col(k) for k in keep], []
    for std, names in aliases.items():
        source = next((present[n] for n in names if n in present), None)
        if source is not None:
            cols.append(F.col(f"`{source}`").cast("string").alias(std))
        elif std in required:
            missing.append(std)
        else:
            cols.append(F.lit(defaults.get(std)).cast("string").alias(std))
    if missing:
        raise ValueError(f"catalogue export lacks required columns {missing}; found {df.columns}")
    return df.select(*cols)


def file_encodings(spark: SparkSession, paths: list[str] | str) -> list[tuple[str, str, dt.datetime]]:
    """(file, charset, modification time) per file; UTF-8 when every line is valid UTF-8, else ISO-8859-1."""
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file"),
                                          F.col("_metadata.file_modification_time").alias("modified"),
                                          F.is_valid_utf8("value").alias("ok"))
    flags = lines.groupBy("file").agg(F.bool_and("ok").alias("utf8"), F.max("modified").alias("modified")).collect()
    return sorted((r["file"], "UTF-8" if r["utf8"] else "ISO-8859-1", r["modified"]) for r in flags)


def _snapshot_of(path: str, modified: dt.datetime | None, pattern: str | None) -> dt.datetime:
    if pattern:
        m = re.search(pattern, path)
        if not m:
            raise ValueError(f"no snapshot date in path {path!r}")
        digits = re.sub(r"\D", "", m.group(1))
        fmt = {8: "%Y%m%d", 12: "%Y%m%d%H%M", 14: "%Y%m%d%H%M%S"}.get(len(digits))
        if fmt is None:
            raise ValueError(f"cannot read a date from {m.group(1)!r}")
        return dt.datetime.strptime(digits, fmt)
    if modified is None:
        raise ValueError(f"no modification time for {path!r}")
    return modified.replace(tzinfo=None)


def read_export_file(spark: SparkSession, path: str, charset: str, sep: str, snapshot: dt.datetime) -> DataFrame:
    """One export file as the standard catalogue columns, damaged long rows skipped."""
    reader = (spark.read.option("sep", sep).option("encoding", charset).option("multiLine", "true")
              .option("quote", '"').option("escape", '"'))
    header = reader.option("header", "false").csv(path).first()
    if header is None:
        raise ValueError(f"empty catalogue export {path!r}")
    names = [clean_header(h or f"_c{i}") for i, h in enumerate(header)]
    if len({n.lower() for n in names}) != len(names):
        raise ValueError(f"repeated header names in {path!r}: {names}")
    schema = ", ".join(f"`{n}` string" for n in names + [_RAW])
    rows = (reader.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", _RAW).csv(path)
            # a multi-line file is read as one partition, so the low bits of the id are the row's position
            .withColumn("row_no", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS)) + 1))
    # Spark keeps the raw text of rows whose field count differs from the header's; of
    # those, short rows stay (padded with nulls) and rows with surplus fields are damaged.
    unquoted = F.regexp_replace(F.regexp_replace(F.col(_RAW), r'"(?:[^"]|"")*"', ""), r"[\r\n]+$", "")
    n_fields = F.size(F.split(unquoted, re.escape(sep), -1))
    # Parsed once and kept in the checkpoint folder: later plans may prune a raw CSV read
    # down to the corrupt-record column alone, which Spark does not allow.
    rows = materialize(rows.where(F.col(_RAW).isNull() | (n_fields <= len(names))).drop(_RAW))
    fields = rows.select(F.lit(snapshot).cast("timestamp_ntz").alias("snapshot"), F.col("row_no").cast("bigint"),
                         *[F.nullif(F.col(f"`{n}`"), F.lit("")).alias(n) for n in names])
    return conform_columns(fields, keep=["snapshot", "row_no"])


def read_catalog_exports(spark: SparkSession, paths: list[str] | str, sep: str = "\t",
                         snapshot_pattern: str | None = None) -> DataFrame:
    """All export files under ``paths`` (files, folders or globs) as one catalogue table.

    The snapshot of a file is the date in its path (file or folder name) when
    ``snapshot_pattern`` (a regular expression whose first group holds
    ``yyyyMMdd[HHmm[ss]]`` digits, with or without separators) is given, else
    its modification time.
    """
    encodings = file_encodings(spark, paths)
    if not encodings:
        raise ValueError(f"no catalogue exports under {paths!r}")
    parts = [read_export_file(spark, f, charset, sep, _snapshot_of(f, modified, snapshot_pattern))
             for f, charset, modified in encodings]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def parse_exports(exports: DataFrame) -> DataFrame:
    """All records of export files held whole (file, content), damaged ones too.

    Columns: ``file``, ``snapshot`` (the time in the file's name), ``row_no``, the standard columns, ``damaged``
    (more fields than the first line names), ``missing`` (required columns that the file lacks) and the ``record``.
    """
    text = F.when(F.is_valid_utf8(F.col("content").cast("string")), F.decode("content", "UTF-8")).otherwise(
        F.decode("content", "ISO-8859-1"))
    records = F.regexp_extract_all(F.regexp_replace(text, "^\ufeff", ""), F.lit(EXPORT_RECORD), 0)
    time = F.regexp_extract("file", r"(\d{4}\.\d{2}\.\d{2}-\d{2}\.\d{2})", 1)
    files = exports.select("file", F.try_to_timestamp(time, F.lit("yyyy.MM.dd-HH.mm")).cast("timestamp_ntz").alias("snapshot"),
                           records.alias("records"))
    first = F.coalesce(F.try_element_at("records", F.lit(1)), F.lit(""))
    tabs = F.contains(first, F.lit("\t"))

    def fields(record):
        return F.when(F.col("tabs"), record_fields(record, "\t")).otherwise(record_fields(record, ";"))

    files = files.withColumn("tabs", tabs).withColumn(
        "header", F.transform(fields(first), lambda name: F.lower(F.trim(F.replace(name, F.lit('"'), F.lit(""))))))
    place = {name: F.array_position("header", F.element_at(F.array_intersect("header", F.array(*map(F.lit, aliases))), 1))
             for name, aliases in CATALOG_ALIASES.items()}
    known = {name: F.arrays_overlap("header", F.array(*map(F.lit, aliases))) for name, aliases in CATALOG_ALIASES.items()}
    missing = F.array_compact(F.array(*[F.when(~known[name], F.lit(name)) for name in REQUIRED]))
    rows = (files.select("file", "snapshot", "tabs", "header", missing.alias("missing"),
                         F.posexplode(F.slice("records", 2, 2**31 - 1)).alias("position", "record"))
            .withColumn("fields", fields(F.col("record"))))

    def column(name: str):
        value = field_value(F.try_element_at("fields", place[name].cast("int")))
        return F.when(known[name], value).otherwise(F.lit(DEFAULTS.get(name))).alias(name)

    return rows.select("file", "snapshot", (F.col("position") + 1).cast("bigint").alias("row_no"), *map(column, STANDARD),
                       (F.size("fields") > F.size("header")).alias("damaged"), "missing", "record")
