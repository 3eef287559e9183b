"""Topic trends: what users write about, month over month.

User text messages of a month and the month before are cleaned (junk removed,
text folded to ASCII, stop words dropped) and assigned the first matching
topic of a small taxonomy. Everything from there is grouping on the topic or
the cleaned text: month-over-month counts, shares and changes, frequency
rankings and per-topic movers. Cleaning and classification are Column
expressions, so they run inside whole-stage code generation with no Python
in the row path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlastat.functions.keys import month_of, user_key
from parlastat.functions.labels import change_label, spanish_month_label, thousands_label
from parlastat.functions.text import classify_topic, clean_text, starts_with_any, strip_whitespace
from parlastat.operators.frequent import frequent_values
from parlastat.operators.ranking import top_k, top_k_per_group
from parlastat.period import Period, ts_literal

ANSWER_TO_QUESTION = "Answer to question"


def read_taxonomy(taxonomy: DataFrame) -> list[tuple[int, str, list[str]]]:
    """The topic taxonomy as (priority, topic, keywords).

    The taxonomy is configuration maintained by hand; it becomes one ``CASE``
    expression, so it is read to the driver once, whole.
    """
    rows = taxonomy.select("priority", "topic", "keywords").collect()
    return [(r["priority"], r["topic"], list(r["keywords"] or [])) for r in rows]


def _is_user_text() -> Column:
    return ((F.col("msg_from") == "user") & (F.col("message_type") == "Text") & (F.length("message") > 2)
            & F.col("comprehension_type").isNotNull() & (F.col("comprehension_type") != ANSWER_TO_QUESTION))


def selected_user_texts(messages: DataFrame, month: Period) -> DataFrame:
    """Distinct (session, date, id, message) of user text messages of the month and the one before."""
    rows = messages.where(_is_user_text() & month.with_previous_month().contains(F.col("session_creation_time")))
    return rows.select("session_id", F.to_date("creation_time").alias("date"), "id", "message").distinct()


def _trimmed_ok(message: Column, junk_prefixes: list[str]) -> Column:
    """True when the trimmed text is longer than 2 and starts with no junk prefix."""
    return (F.length(message) > 2) & ~starts_with_any(message, junk_prefixes)


def drop_junk(selected: DataFrame, junk_prefixes: list[str]) -> DataFrame:
    """Trims Unicode whitespace and drops texts of length <= 2 or starting with a junk prefix."""
    trimmed = selected.withColumn("message", strip_whitespace(F.col("message")))
    return trimmed.where(_trimmed_ok(F.col("message"), junk_prefixes))


def user_text_messages(messages: DataFrame, month: Period, junk_prefixes: list[str]) -> DataFrame:
    return drop_junk(selected_user_texts(messages, month), junk_prefixes)


def _cleaned(df: DataFrame, stopwords: list[str], columns: list) -> DataFrame:
    """Adds ``clean`` through a one-row generator, so each text is cleaned exactly once.

    Filters on the cleaned text or on the topic stay above the generator:
    Catalyst cannot inline the cleaning into every pushed-down predicate.
    """
    return df.select(*columns, F.inline(F.array(F.struct(clean_text(F.col("message"), stopwords).alias("clean")))))


def classify_messages(texts: DataFrame, stopwords: list[str], taxonomy: list[tuple[int, str, list[str]]],
                      fallback: str | None) -> DataFrame:
    """Adds the cleaned text, its topic, month and user key; drops texts that clean to nothing."""
    kept = _cleaned(texts, stopwords, ["session_id", "id", "date", "message"]).where(F.col("clean") != "")
    return kept.select(
        "session_id", "id", "date", month_of("date").alias("month"), user_key("session_id").alias("user_key"),
        "message", "clean", classify_topic(F.col("clean"), taxonomy, fallback).alias("topic"))


def with_chat_link(classified: DataFrame, base_url: str) -> DataFrame:
    """Adds a link to the user's chat history (base URL plus user key)."""
    return classified.withColumn("chat_link", F.concat(F.lit(base_url), F.col("user_key")))


def _two_month_counts(classified: DataFrame, month: Period, keys: list[str]) -> DataFrame:
    prev_start, cur_start = month.previous_month().start, month.start
    scoped = classified.where(F.col("month").isin(prev_start, cur_start))
    return scoped.groupBy(*keys).agg(
        F.count_if(F.col("month") == F.lit(prev_start)).cast("long").alias("prev"),
        F.count_if(F.col("month") == F.lit(cur_start)).cast("long").alias("cur"))


def _pct_change():
    return F.when(F.col("prev") != 0, (F.col("cur") - F.col("prev")) / F.col("prev") * 100)


def topic_mom(classified: DataFrame, month: Period) -> DataFrame:
    """Messages per topic in each of the two months with percent change (null and 'new' when prev is 0)."""
    counts = _two_month_counts(classified, month, ["topic"])
    return counts.select(*_compared_topics())


def _compared_topics() -> list:
    return ["topic", "prev", "cur", _pct_change().alias("pct_change"),
            F.when(F.col("prev") == 0, "new").otherwise("existed").alias("status")]


def message_mom(classified: DataFrame, month: Period, min_count: int = 10) -> DataFrame:
    """Per cleaned text: counts, shares of each month's total (taken before the cut) and change."""
    counts = _two_month_counts(classified, month, ["clean"])
    prev_total = counts.select(F.sum("prev")).scalar()
    cur_total = counts.select(F.sum("cur")).scalar()
    return counts.where((F.col("prev") >= min_count) & (F.col("cur") >= min_count)).select(
        "clean", "prev", "cur",
        F.try_divide(F.col("prev") * 100.0, prev_total).alias("prev_share"),
        F.try_divide(F.col("cur") * 100.0, cur_total).alias("cur_share"),
        F.bround(_pct_change(), 5).alias("pct_change"),
        F.when(F.col("prev") == 0, "new").when(F.col("cur") == 0, "disappeared").otherwise("existed").alias("status"))


def dated_texts(messages: DataFrame, junk_prefixes: list[str], stopwords: list[str],
                since: dt.date | None = None) -> DataFrame:
    """Cleaned user texts with their month and that of their session, from sessions since a day or of all time."""
    start = F.col("session_creation_time")
    chosen = messages.where(_is_user_text() & (start >= ts_literal(since) if since else start.isNotNull()))
    texts = drop_junk(chosen.select("id", "message", month_of("creation_time").alias("month"),
                                    month_of("session_creation_time").alias("session_month")), junk_prefixes)
    return _cleaned(texts, stopwords, ["session_month", "month", "id"]).where(F.col("clean") != "")


def topic_history(counts: DataFrame, taxonomy: list[tuple[int, str, list[str]]], fallback: str | None) -> DataFrame:
    """The month-over-month comparison of topics for every month, from message counts per text and month.

    As in the comparison of one month, messages count for a month if their session began in it or the month before.
    Each text is classified once per month, however often it was written.
    """
    months = counts.select(F.col("session_month").alias("period")).distinct()
    own = F.explode(F.array("session_month", F.add_months("session_month", 1))).alias("period")
    is_cur, is_prev = F.col("month") == F.col("period"), F.col("month") == F.add_months("period", -1)
    texts = (counts.select("*", own).where(is_cur | is_prev).join(months, "period", "left_semi")
             .groupBy("period", "clean").agg(F.sum(F.when(is_prev, F.col("messages")).otherwise(0)).alias("prev"),
                                             F.sum(F.when(is_cur, F.col("messages")).otherwise(0)).alias("cur")))
    topics = (texts.withColumn("topic", classify_topic(F.col("clean"), taxonomy, fallback))
              .groupBy("period", "topic").agg(F.sum("prev").alias("prev"), F.sum("cur").alias("cur")))
    return topics.select("period", *_compared_topics())


def top_messages(classified: DataFrame, k: int | None = 10000) -> DataFrame:
    """Most frequent cleaned texts over every classified row, whatever the month.

    With a ``k``, the rows are read several times, so they should come from a stored table.
    """
    counts = (classified.groupBy("clean").agg(F.count("*").alias("messages")) if k is None
              else frequent_values(classified, "clean", k, "messages"))
    ranked = top_k(counts, [F.col("messages").desc(), F.col("clean").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "clean", "messages")


def top_unclassified(classified: DataFrame, fallback: str | None, k: int | None = 100) -> DataFrame:
    """Most frequent cleaned texts of the fallback topic, to extend the taxonomy."""
    return top_messages(classified.where(F.col("topic") == F.lit(fallback)), k)


def top_movers(classified: DataFrame, month: Period, k: int = 3, min_count: int = 100) -> DataFrame:
    """Per topic, the k largest rises and k largest falls among texts with more than ``min_count`` this month."""
    counts = _two_month_counts(classified, month, ["topic", "clean"])
    cands = counts.where(F.col("cur") > min_count).withColumn("pct_change", _pct_change())
    is_new = F.col("pct_change").isNull()
    up = top_k_per_group(cands, ["topic"], [is_new.desc(), F.col("pct_change").desc(), F.col("clean").asc()], k)
    down = top_k_per_group(cands, ["topic"], [is_new.asc(), F.col("pct_change").asc(), F.col("clean").asc()], k)
    cols = ["topic", "direction", F.col("rank").cast("int").alias("rank"), "clean", "prev", "cur", "pct_change"]
    return (up.withColumn("direction", F.lit("up")).select(*cols)
            .unionByName(down.withColumn("direction", F.lit("down")).select(*cols)))


def topic_ranking(mom: DataFrame, exclude: list[str], k: int | None = 10) -> DataFrame:
    """Top topics by this month's count, without excluded topics."""
    kept = mom.where(~F.col("topic").isin(exclude)) if exclude else mom
    ranked = top_k(kept, [F.col("cur").desc(), F.col("topic").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "topic", "cur")


def ranking_text(ranking: DataFrame, month: Period) -> DataFrame:
    """One row: 'rank-topic' lines in rank order, joined by newlines."""
    lines = F.sort_array(F.collect_list(F.struct("rank", "topic")))
    text = F.array_join(F.transform(lines, lambda r: F.concat(r["rank"].cast("string"), F.lit("-"), r["topic"])), "\n")
    return ranking.agg(text.alias("text")).select(month.start_col().alias("period"), F.coalesce("text", F.lit("")).alias("text"))


def topic_trend_labels(mom: DataFrame, month: Period) -> DataFrame:
    """Display labels: count in thousands, signed change or 'NUEVO', Spanish month label."""
    return mom.select(
        "topic", thousands_label(F.col("cur")).alias("cur_label"),
        change_label(F.col("prev"), F.col("cur"), F.col("status") == "new").alias("change_label"),
        spanish_month_label(month.start_col()).alias("month_label"))


def filter_funnel(selected: DataFrame, junk_prefixes: list[str], stopwords: list[str]) -> DataFrame:
    """Rows in, removed and left at each cleaning stage, all counted in one pass over the selection."""
    trimmed = selected.select(strip_whitespace(F.col("message")).alias("message"))
    flagged = _cleaned(trimmed.withColumn("junk_ok", _trimmed_ok(F.col("message"), junk_prefixes)),
                       stopwords, ["junk_ok"])
    n = flagged.agg(F.count("*").alias("selected"), F.count_if("junk_ok").alias("texts"),
                    F.count_if(F.col("junk_ok") & (F.col("clean") != "")).alias("classified"))
    def stage(position: int, name: str, rows_in: str, rows_left: str) -> Column:
        return F.struct(F.lit(position).alias("position"), F.lit(name).alias("stage"),
                        F.col(rows_in).alias("rows_in"), F.col(rows_left).alias("rows_left"))

    stages = F.inline(F.array(stage(1, "selected", "selected", "selected"), stage(2, "junk", "selected", "texts"),
                              stage(3, "empty_clean", "texts", "classified")))
    rows = n.select(stages)
    return rows.select(F.col("position").cast("int"), "stage", F.col("rows_in").cast("long"),
                       (F.col("rows_in") - F.col("rows_left")).cast("long").alias("removed"),
                       F.col("rows_left").cast("long"))


def misunderstood_texts(labels: DataFrame, messages: DataFrame, stopwords: list[str]) -> DataFrame:
    """Cleaned user texts that the bot failed to understand, with how often and for how many users.

    ``labels`` holds the outcomes of messages. Only the texts of labelled messages are read and cleaned,
    each once, before they meet their labels.
    """
    labelled = labels.select("message_id").distinct()
    texts = (messages.select(F.col("id").alias("message_id"), "message").join(labelled, "message_id", "left_semi")
             .dropDuplicates(["message_id"]))
    cleaned = _cleaned(texts, stopwords, ["message_id"]).where(F.col("clean") != "")
    failed = F.col("outcome").isin("not_understood", "none_of_these")
    counts = labels.join(cleaned, "message_id").groupBy("clean").agg(
        F.count_if(F.col("outcome") == "not_understood").alias("not_understood"),
        F.count_if(F.col("outcome") == "none_of_these").alias("none_of_these"),
        F.count_distinct(F.when(failed, user_key("session_id"))).alias("users"), F.count("*").alias("labels"))
    failures = F.col("not_understood") + F.col("none_of_these")
    return counts.where(failures > 0).withColumn("failure_share", failures / F.col("labels"))
