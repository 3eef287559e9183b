"""The consolidated indicator table of a month and its completeness check.

Each module contributes one-row results; here they become ``(code, value,
text_value)`` rows and are laid onto the fixed list of sixteen dashboard
codes, so a missing indicator shows as a dash instead of a missing row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dashboard rows, in display order. D9, D10 and D12 are labels with no computation.
DASHBOARD_CODES = ["D2", "D3", "D4", "D5", "D6", "D7", "D8", "D9", "D10", "D11",
                   "D12", "D13", "D14", "D15", "D16", "D17"]
MISSING = "-"


def kpi_dashboard(spark: SparkSession, values: DataFrame) -> DataFrame:
    """All sixteen codes with their numeric or text value (code, value, text_value); '-' when both are missing."""
    codes = spark.createDataFrame([(i, c) for i, c in enumerate(DASHBOARD_CODES)], "pos int, code string")
    values = values.groupBy("code").agg(F.max("value").alias("value"), F.max("text_value").alias("text_value"))
    # One row per indicator code, so at most len(DASHBOARD_CODES) rows whatever the log volume.
    joined = codes.join(F.broadcast(values), "code", "left")
    has_text = F.col("text_value").isNotNull() & (F.col("text_value") != "")
    text = F.when(has_text, F.col("text_value")).when(F.col("value").isNull(), F.lit(MISSING))
    return joined.select("pos", "code", "value", text.alias("text_value")).orderBy("pos").drop("pos")


def kpi_completeness(dashboards: DataFrame) -> DataFrame:
    """Per period: present and missing codes (of sixteen), missing ones sorted by number."""
    present = F.col("value").isNotNull() | (F.col("text_value").isNotNull() & (F.col("text_value") != MISSING))
    number = F.substring(F.col("code"), 2, 10).cast("int")
    missing_sorted = F.sort_array(F.collect_list(F.when(~present, F.struct(number.alias("n"), F.col("code")))))
    return dashboards.groupBy("period").agg(
        F.count_if(present).cast("int").alias("present"),
        F.count_if(~present).cast("int").alias("missing"),
        F.transform(missing_sorted, lambda s: s["code"]).alias("missing_codes"))


def latest_values(runs: DataFrame, *more: str) -> DataFrame:
    """Per period and indicator, what the latest run stored (larger run id on ties), nulls included.

    ``more`` names further columns of ``runs`` to keep.
    """
    latest = F.max(F.struct("run_at", "run_id", "value", "text_value", *more)).alias("run")
    return runs.groupBy("period", "indicator").agg(latest).select(
        "period", "indicator", "run.value", "run.text_value", "run.run_at", "run.run_id", *[f"run.{c}" for c in more])


def stored_dashboards(runs: DataFrame) -> DataFrame:
    """All sixteen codes of every period from stored indicator values; '-' where nothing is stored."""
    codes = F.explode(F.array(*[F.lit(code) for code in DASHBOARD_CODES]))
    rows = runs.select("period").distinct().select("period", codes.alias("code"))
    joined = rows.join(latest_values(runs).withColumnRenamed("indicator", "code"), ["period", "code"], "left")
    text = F.coalesce("text_value", F.when(F.col("value").isNull(), F.lit(MISSING)))
    return joined.select("period", "code", "value", text.alias("text_value"), "run_at")
