"""Audience and push reach: conversations, users, push-opened and push-reached sessions.

Each metric filters on its own time column (session start, message time or
event time) with half-open bounds that Catalyst pushes into the Parquet scan,
then counts exact distinct keys. Spark plans distinct counts as partial
aggregates, so each map task removes its own repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlastat.functions.keys import partition_date, user_key
from parlastat.operators.distinct_days import DistinctDays
from parlastat.operators.totals import with_total_row
from parlastat.period import Period, ts_literal

PUSH_CAUSE = "WhatsAppTemplate"
PUSH_PREFIX = "Template"
TEMPLATE_START = "Template "
SENT_EVENT = "notification-status-sent"
READ_EVENT = "notification-status-read"


def users_and_conversations(sessions: DataFrame, p: Period) -> DataFrame:
    """One row: distinct sessions and distinct user keys of sessions started in the period."""
    in_p = sessions.where(p.contains(F.col("session_creation_time"))).select("session_id")
    return in_p.agg(
        F.count_distinct("session_id").alias("conversations"),
        F.count_distinct(user_key("session_id")).alias("users"),
    ).select(p.start_col().alias("period"), "conversations", "users")


def approx_users_and_conversations(sessions: DataFrame, p: Period, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of the same two counts, for fast dashboards.

    ``rsd`` 0.005 keeps three standard errors under 2%; repeated rows hash to the
    same register and never inflate the estimate.
    """
    in_p = sessions.where(p.contains(F.col("session_creation_time"))).select("session_id")
    return in_p.agg(
        F.approx_count_distinct("session_id", rsd).cast("double").alias("conversations"),
        F.approx_count_distinct(user_key("session_id"), rsd).cast("double").alias("users"),
    ).select(p.start_col().alias("period"), "conversations", "users")


def sessions_by_start_cause(sessions: DataFrame, p: Period, always: str = PUSH_CAUSE) -> DataFrame:
    """Distinct sessions per starting cause (null is its own row); ``always`` is present, 0 if absent."""
    spark = sessions.sparkSession
    counts = (sessions.where(p.contains(F.col("session_creation_time")))
              .groupBy("starting_cause").agg(F.count_distinct("session_id").alias("sessions")))
    floor = spark.createDataFrame([(always, 0)], "starting_cause string, sessions bigint")
    return (counts.unionByName(floor).groupBy("starting_cause")
            .agg(F.max("sessions").cast("long").alias("sessions")))


def sessions_reached(messages: DataFrame, p: Period) -> DataFrame:
    """One row: distinct sessions with a message starting with 'Template', by message time."""
    hits = messages.where(p.contains(F.col("creation_time")) & F.col("message").startswith(PUSH_PREFIX))
    return hits.agg(F.count_distinct("session_id").alias("sessions_reached")).select(
        p.start_col().alias("period"), "sessions_reached")


def push_messages_sent(delivery_events: DataFrame, messages: DataFrame, p: Period) -> DataFrame:
    """One row: distinct Template message ids in sessions with a sent event in the period.

    Only the event is time-filtered. The event side is reduced to distinct
    session ids and joined as a semi join, so repeated events never multiply
    messages and no DISTINCT has to undo a fan-out.
    """
    sent = (delivery_events.where((F.col("events_name") == SENT_EVENT) & p.contains(F.col("creation_time")))
            .select("session_id").distinct())
    pushes = messages.where(F.col("message").startswith(PUSH_PREFIX)).select("id", "session_id")
    hits = pushes.join(sent, "session_id", "left_semi")
    return hits.agg(F.count_distinct("id").alias("push_messages")).select(
        p.start_col().alias("period"), "push_messages")


def channel_daily_sessions(sessions: DataFrame, p: Period, id_like: str | None, name_like: str | None) -> DataFrame:
    """Distinct sessions per partition date, channel id and name for channels matching both LIKE patterns.

    The date comes from the ``year/month/day`` partition strings, so on a
    partitioned table the range predicate prunes partitions.
    """
    if id_like is None or name_like is None:
        return sessions.sparkSession.createDataFrame(
            [], "date date, channel_id string, channel_name string, sessions bigint")
    day = partition_date()
    chosen = (sessions.withColumn("date", day)
              .where(p.contains_date(F.col("date"))
                     & F.col("channel_id").like(id_like) & F.col("channel_name").like(name_like)))
    return (chosen.groupBy("date", "channel_id", "channel_name")
            .agg(F.count_distinct("session_id").alias("sessions")))


def channel_period_totals(daily: DataFrame) -> DataFrame:
    """Per-date sums of daily channel counts plus one overall row (null date)."""
    return with_total_row(daily.select("date", "sessions"), "date", "sessions")


def traffic_daily_series(sessions: DataFrame, p: Period) -> DataFrame:
    """Per calendar date of session start: conversations, users and push-opened sessions."""
    in_p = sessions.where(p.contains(F.col("session_creation_time")))
    return (in_p.groupBy(F.to_date("session_creation_time").alias("date"))
            .agg(F.count_distinct("session_id").alias("conversations"),
                 F.count_distinct(user_key("session_id")).alias("users"),
                 F.count_distinct(F.when(F.col("starting_cause") == PUSH_CAUSE, F.col("session_id")))
                 .alias("push_opened")))


def push_campaigns(messages: DataFrame, delivery_events: DataFrame, p: Period) -> DataFrame:
    """Reach, reading and answers of every template pushed in the period.

    Reads and answers count when they follow the session's first push of the template, however late.
    The latest read and the latest answer of a session decide that, so one row per session is joined.
    """
    template = F.substring_index(F.expr(f"substring(message, {len(TEMPLATE_START) + 1})"), " ", 1)
    pushes = messages.where(p.contains(F.col("creation_time")) & F.col("message").startswith(TEMPLATE_START))
    # A message belongs to one session, so messages can be counted per session first.
    reached = pushes.groupBy(template.alias("template"), "session_id").agg(
        F.count_distinct("id").alias("messages"), F.min("creation_time").alias("first_push"))
    # Nothing before the period can follow one of its pushes.
    since = F.col("creation_time") >= ts_literal(p.start)
    reads = (delivery_events.where((F.col("events_name") == READ_EVENT) & since)
             .groupBy("session_id").agg(F.max("creation_time").alias("last_read")))
    answers = (messages.where((F.col("msg_from") == "user") & since)
               .groupBy("session_id").agg(F.max("creation_time").alias("last_answer")))
    return (reached.join(reads, "session_id", "left").join(answers, "session_id", "left")
            .groupBy("template").agg(
                F.sum("messages").alias("messages"), F.count("*").alias("sessions"),
                F.count_distinct(user_key("session_id")).alias("users"),
                F.count_if(F.col("last_read") >= F.col("first_push")).alias("read_sessions"),
                F.count_if(F.col("last_answer") > F.col("first_push")).alias("answered_sessions")))


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """Users of each starting week (Monday) who came back 0, 1, 2 ... weeks later, and their share."""
    week = F.date_sub(F.next_day(F.to_date("session_creation_time"), "Mon"), 7)
    weeks = sessions.select(user_key("session_id").alias("user"), week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user"))
    users = (weeks.withColumn("cohort_week", cohort)
             .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
             .agg(F.count("*").alias("users")))
    started = F.max("users").over(Window.partitionBy("cohort_week"))
    return users.withColumn("share", F.col("users") / started)


def months_with_sessions(sessions: DataFrame) -> DataFrame:
    """The first day of every calendar month in which a session began."""
    month = F.trunc(F.to_date("session_creation_time"), "month")
    return sessions.select(month.alias("period")).dropna().distinct()


def activity(sessions: DataFrame) -> DataFrame:
    """Who was active when: (date, kind, key) of each session's user and of the conversation itself."""
    kinds = F.array(F.struct(F.lit("users").alias("kind"), user_key(F.col("session_id")).alias("key")),
                    F.struct(F.lit("conversations").alias("kind"), F.col("session_id").alias("key")))
    return sessions.select(F.to_date("session_creation_time").alias("date"), F.inline(kinds))


def rolling_activity(days: DistinctDays, sizes: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct users and conversations of the last days, and the share of the users of 30 days that came that day."""
    counts = days.rolling(sizes)
    columns = [F.coalesce(F.max(F.when((F.col("kind") == kind) & (F.col("days") == n), F.col("n"))), F.lit(0))
               .alias(f"{kind}_{n}") for kind in ("users", "conversations") for n in sizes]
    rows = counts.groupBy("date").agg(*columns)
    return rows.withColumn("stickiness", F.try_divide(f"users_{sizes[0]}", f"users_{sizes[-1]}"))
