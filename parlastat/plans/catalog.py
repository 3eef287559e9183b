"""Catalogue report: what the bot can answer and what changed between exports.

Catalogue exports are snapshots of the intent table. The newest snapshot is
'current' and the one before it 'previous'. Counts are distinct intents and
topics per role; differences compare the relevant (active, user-facing,
non-push) intents of both roles with one full outer join on the key. Reply
lengths are compared as sums of lengths, so no reply text is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlastat.functions.catalog_flags import content_kind, parse_active_flag
from parlastat.functions.keys import user_key
from parlastat.functions.text import starts_with_any
from parlastat.period import Period

CURRENT, PREVIOUS = "current", "previous"
PUSH_SPELLINGS = ["push", "PUSH", "Push"]
LOGIN_MARKER = "Login"
MODIFIED_TOLERANCE = 5


def tag_snapshots(catalog: DataFrame) -> DataFrame:
    """Adds ``role``: the latest snapshot is 'current', the next older 'previous'; older rows are dropped.

    Raises ValueError for a catalogue with fewer than two snapshots, an empty one included.
    """
    found = catalog.where("snapshot is not null").groupBy("snapshot").count().orderBy(F.desc("snapshot")).limit(2)
    snapshots = [row["snapshot"] for row in found.collect()]
    if len(snapshots) < 2:
        raise ValueError("the catalogue needs at least two snapshots")
    latest, before = (F.lit(value).cast(catalog.schema["snapshot"].dataType) for value in snapshots)
    role = F.when(F.col("snapshot") == latest, F.lit(CURRENT)).when(F.col("snapshot") == before, F.lit(PREVIOUS))
    return catalog.withColumn("role", role).where(F.col("role").isNotNull())


def conform_snapshots(catalog: DataFrame) -> DataFrame:
    """Tagged rows with the parsed active flag and content kind."""
    tagged = tag_snapshots(catalog)
    active_type = catalog.schema["active"].dataType
    return tagged.select(
        "role", "snapshot", "row_no", "id", "name", "topic", "topic_path",
        parse_active_flag(F.col("active"), active_type).alias("active"),
        content_kind(F.col("bot_says")).alias("kind"), "bot_says")


def relevant(conformed: DataFrame, path_prefixes: list[str]) -> DataFrame:
    """Active, user-facing intents: a path not under an excluded prefix nor a login flow, no push in the name."""
    name_ok = F.col("name").isNull() | ~_contains_any(F.col("name"), PUSH_SPELLINGS)
    return conformed.where(
        F.col("active") & F.col("topic_path").isNotNull()
        & ~starts_with_any(F.col("topic_path"), path_prefixes)
        & ~F.col("topic_path").contains(LOGIN_MARKER)
        & name_ok)


def _contains_any(c: Column, parts: list[str]) -> Column:
    out = F.lit(False)
    for part in parts:
        out = out | c.contains(part)
    return out


def catalog_inventory(conformed: DataFrame) -> DataFrame:
    """Per role: distinct intents and topics, in total, active and inactive."""
    active, inactive = F.col("active"), ~F.col("active")
    counts = conformed.groupBy("role").agg(
        F.count_distinct("id").alias("intents"),
        F.count_distinct(F.when(active, F.col("id"))).alias("active_intents"),
        F.count_distinct(F.when(inactive, F.col("id"))).alias("inactive_intents"),
        F.count_distinct("topic").alias("topics"),
        F.count_distinct(F.when(active, F.col("topic"))).alias("active_topics"))
    return counts.withColumn("inactive_topics", F.col("topics") - F.col("active_topics"))


def catalog_relevant_counts(conformed: DataFrame, path_prefixes: list[str]) -> DataFrame:
    """Per role: distinct relevant intents and topics overall and per content kind."""
    rel = relevant(conformed, path_prefixes)
    action, wording = F.col("kind") == "action", F.col("kind") == "wording"
    counts = rel.groupBy("role").agg(
        F.count_distinct("id").alias("intents"),
        F.count_distinct("topic").alias("topics"),
        F.count_distinct(F.when(action, F.col("id"))).alias("action_intents"),
        F.count_distinct(F.when(action, F.col("topic"))).alias("action_topics"),
        F.count_distinct(F.when(wording, F.col("id"))).alias("wording_intents"),
        F.count_distinct(F.when(wording, F.col("topic"))).alias("wording_topics"))
    roles = conformed.sparkSession.createDataFrame([(CURRENT,), (PREVIOUS,)], "role string")
    filled = roles.join(counts, "role", "left")
    return filled.select("role", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts.columns if c != "role"])


def key_diff(conformed: DataFrame, path_prefixes: list[str], key: str) -> DataFrame:
    """Each distinct key relevant in either role: 'new', 'removed' or 'common'."""
    rel = relevant(conformed, path_prefixes).where(F.col(key).isNotNull())
    per_key = rel.groupBy(key).agg(
        F.max(F.col("role") == CURRENT).alias("in_cur"), F.max(F.col("role") == PREVIOUS).alias("in_prev"))
    status = (F.when(F.col("in_cur") & F.col("in_prev"), "common")
              .when(F.col("in_cur"), "new").otherwise("removed"))
    return per_key.select(key, status.alias("status"))


def catalog_modified(conformed: DataFrame, path_prefixes: list[str], tol: int = MODIFIED_TOLERANCE) -> DataFrame:
    """Common intents whose space-joined reply length changed by more than ``tol`` characters."""
    rel = relevant(conformed, path_prefixes)

    def joined_length(role: str) -> Column:
        mine = F.col("role") == role
        total = F.sum(F.when(mine, F.length("bot_says")))
        n = F.count(F.when(mine, F.col("bot_says")))
        return F.greatest(F.coalesce(total, F.lit(0)) + n - 1, F.lit(0)).cast("long")

    per_id = rel.groupBy("id").agg(
        F.max(F.col("role") == CURRENT).alias("in_cur"), F.max(F.col("role") == PREVIOUS).alias("in_prev"),
        joined_length(PREVIOUS).alias("len_prev"), joined_length(CURRENT).alias("len_cur"))
    common = per_id.where(F.col("in_cur") & F.col("in_prev"))
    return common.select("id", "len_prev", "len_cur",
                         (F.abs(F.col("len_cur") - F.col("len_prev")) > tol).alias("modified"))


def catalog_report(conformed: DataFrame, path_prefixes: list[str]) -> DataFrame:
    """One row: D7 active topics, D8 relevant topics and the change counts."""
    inv = catalog_inventory(conformed).where(F.col("role") == CURRENT)
    rel = catalog_relevant_counts(conformed, path_prefixes).where(F.col("role") == CURRENT)
    ids = key_diff(conformed, path_prefixes, "id")
    topics = key_diff(conformed, path_prefixes, "topic")
    mod = catalog_modified(conformed, path_prefixes)

    def count_status(df: DataFrame, status: str) -> Column:
        return df.where(F.col("status") == status).select(F.count("*")).scalar()

    active_topics = inv.select(F.max("active_topics")).scalar()
    relevant_topics = rel.select(F.max("topics")).scalar()
    modified = mod.where(F.col("modified")).select(F.count("*")).scalar()
    spark = conformed.sparkSession
    return spark.range(1).select(
        F.coalesce(active_topics, F.lit(0)).cast("long").alias("active_topics"),
        F.coalesce(relevant_topics, F.lit(0)).cast("long").alias("relevant_topics"),
        count_status(ids, "new").cast("long").alias("new_intents"),
        count_status(ids, "removed").cast("long").alias("removed_intents"),
        count_status(topics, "new").cast("long").alias("new_topics"),
        count_status(topics, "removed").cast("long").alias("removed_topics"),
        modified.cast("long").alias("modified_intents"))


def catalog_usage(catalog: DataFrame, messages: DataFrame, p: Period) -> DataFrame:
    """Every active or triggered content with its use in the period.

    Compares the latest snapshot with the triggered rules by name, without edge spaces. ``status`` tells
    contents in use from those never used, switched off but still triggered, or missing from the catalogue.
    """
    latest = catalog.select(F.max("snapshot")).scalar()
    active = parse_active_flag(F.col("active"), catalog.schema["active"].dataType)
    listed = (catalog.where(F.col("snapshot") == latest).groupBy(F.trim("name").alias("name"))
              .agg(F.count_distinct("id").alias("intents"), F.bool_or(active).alias("active")))
    triggered = (messages.where(p.contains(F.col("creation_time"))).groupBy(F.trim("rule_name").alias("name"))
                 .agg(F.count_distinct("session_id").alias("sessions"), F.max("creation_time").alias("last_used")))
    status = (F.when(F.col("last_used").isNull(), "unused").when(F.col("active"), "used")
              .when(F.col("active").isNull(), "uncatalogued").otherwise("inactive"))
    return (listed.where(F.col("name") != "").join(triggered.where(F.col("name") != ""), "name", "full")
            .where(F.col("active") | F.col("last_used").isNotNull())
            .select("name", status.alias("status"), F.coalesce("intents", F.lit(0)).cast("long").alias("intents"),
                    F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"), "last_used"))


def topic_history(catalog: DataFrame) -> DataFrame:
    """Each content's topics with the time in which they were valid: (name, topic, valid_from, valid_to).

    A snapshot is valid until the next one; ``valid_to`` is null for the latest. Names count without edge spaces; of
    several rows with a name, the first of the snapshot gives the topic. A content that a snapshot lacks has a gap.
    """
    named = catalog.select("snapshot", F.trim("name").alias("name"), "row_no", "topic").where("name != ''")
    topics = (named.groupBy("snapshot", "name").agg(F.min(F.struct("row_no", "topic")).alias("first"))
              .select("snapshot", "name", "first.topic"))
    times = catalog.select(F.array_sort(F.collect_set("snapshot"))).scalar()  # one per export
    place = F.array_position(times, F.col("snapshot")).cast("int")
    topics = topics.select("*", place.alias("place"), F.try_element_at(times, place + 1).alias("next"))
    # Equal in all rows of an unbroken run of snapshots with the same topic.
    run = F.col("place") - F.row_number().over(Window.partitionBy("name", "topic").orderBy("place"))
    spans = topics.withColumn("run", run).groupBy("name", "topic", "run").agg(
        F.min("snapshot").alias("valid_from"), F.max_by("next", "place").alias("valid_to"))
    return spans.drop("run")


def topic_usage(messages: DataFrame, history: DataFrame, p: Period) -> DataFrame:
    """Sessions, users and contents per topic, by the topic that each content had when its message was sent."""
    used = messages.where(p.contains(F.col("creation_time"))).select(
        "session_id", "creation_time", F.trim("rule_name").alias("name")).where("name != ''")
    valid = (F.col("creation_time") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("creation_time") < F.col("valid_to")))
    # Spans of a name don't overlap, so each message meets one at most.
    known = used.join(history.withColumnRenamed("name", "content"), (F.col("name") == F.col("content")) & valid, "left")
    return known.groupBy("topic").agg(
        F.count_distinct("session_id").alias("sessions"), F.count_distinct(user_key()).alias("users"),
        F.count_distinct("name").alias("contents"))
