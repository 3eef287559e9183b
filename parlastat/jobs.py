"""Entry points: one function per report query, each taking ``(spark, tables_dir)``.

Every function reads the log tables under ``tables_dir`` and returns a
DataFrame; parameters have the monthly defaults of a production run. ``month``
is ``'YYYY-MM'`` or, except in the month-over-month topic jobs, any ``Period``,
such as ``Period.days("2026-03-20", "2026-04-10")``.

Functions with an ``out_dir`` write their per-period tables and indicators
there and return what they stored; without one they write to a new folder under
the cluster's checkpoint folder. Running a period again replaces it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parlastat import __version__
from parlastat.operators.distinct_days import DistinctDays
from parlastat.operators.text_counts import TextCounts
from parlastat.period import Period
from parlastat.plans import availability as av
from parlastat.plans import catalog as cat
from parlastat.plans import contents as ct
from parlastat.plans import dashboard as db
from parlastat.plans import journeys, log_quality
from parlastat.plans import surveys as sv
from parlastat.plans import topics as tp
from parlastat.plans import traffic as tr
from parlastat.plans import understanding as un
from parlastat.session import materialize, scratch_path
from parlastat.sources import extracts
from parlastat.sources.catalog_exports import parse_exports, read_catalog_exports
from parlastat.sources.run_log import Measured, append_run, read_runs, remembered, table_version, whole_runs
from parlastat.sources.sinks import ReportStore, read_kpis, store_all_periods
from parlastat.sources.tables import RuleLists, Tables

DEFAULT_MONTH = "2026-04"
log = logging.getLogger(__name__)


# ------------------------------------------------------------------ traffic

def users_conversations_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                                out_dir: str | None = None) -> DataFrame:
    """Conversations (D2) and unique users (D3) of the month."""
    p = Period.of(month)
    out = ReportStore(spark, out_dir, p)
    result = out.store("users_conversations", tr.users_and_conversations(Tables(spark, tables_dir).sessions, p))
    out.indicators(result, {"D2": "conversations", "D3": "users"})
    return result


def approx_users_conversations(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Estimated conversations and users of the month (HyperLogLog++)."""
    return tr.approx_users_and_conversations(Tables(spark, tables_dir).sessions, Period.of(month))


def push_opened_sessions_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                                 out_dir: str | None = None) -> DataFrame:
    """Sessions per starting cause; the push cause is D4."""
    p = Period.of(month)
    out = ReportStore(spark, out_dir, p)
    result = out.store("sessions_by_cause", tr.sessions_by_start_cause(Tables(spark, tables_dir).sessions, p))
    out.indicators(result.where(F.col("starting_cause") == tr.PUSH_CAUSE), {"D4": "sessions"})
    return result


def push_reached_sessions_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                                  out_dir: str | None = None) -> DataFrame:
    """Sessions reached by a push message (D5)."""
    p = Period.of(month)
    out = ReportStore(spark, out_dir, p)
    result = out.store("sessions_reached", tr.sessions_reached(Tables(spark, tables_dir).messages, p))
    out.indicators(result, {"D5": "sessions_reached"})
    return result


def push_messages_sent_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                               out_dir: str | None = None) -> DataFrame:
    """Push messages sent in sessions with a sent event in the month (D6)."""
    p = Period.of(month)
    t = Tables(spark, tables_dir)
    out = ReportStore(spark, out_dir, p)
    result = out.store("push_messages", tr.push_messages_sent(t.delivery_events, t.messages, p))
    out.indicators(result, {"D6": "push_messages"})
    return result


def push_campaign_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Reach, reading and answers of every push template, to compare campaigns."""
    t = Tables(spark, tables_dir)
    return tr.push_campaigns(t.messages, t.delivery_events, Period.of(month))


def user_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users come back in the weeks after their first conversation."""
    return tr.weekly_retention(Tables(spark, tables_dir).sessions)


def active_users_rolling(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact users and conversations of the last 1, 7 and 30 days for every day, from a stored state.

    The state in ``out_dir`` takes in the sessions once for every version of their table; late ones change the days
    that they belong to.
    """
    days = DistinctDays(spark, os.path.join(out_dir or scratch_path(spark, "report"), "active_days"))
    version = table_version(spark, os.path.join(tables_dir, "bot_sessions.parquet"))
    days.take(tr.activity(Tables(spark, tables_dir).sessions), version)
    return tr.rolling_activity(days)


def _channel_daily(spark, tables_dir, first, last):
    t = Tables(spark, tables_dir)
    rules = t.rules()
    return tr.channel_daily_sessions(t.sessions, Period.days(first, last),
                                     rules.one("channel_id_like"), rules.one("channel_name_like"))


def channel_daily_sessions(spark: SparkSession, tables_dir: str, first: str = "2026-04-01", last: str = "2026-04-30",
                           out_dir: str | None = None) -> DataFrame:
    """Daily distinct sessions of the selected web channels, by partition date."""
    out = ReportStore(spark, out_dir, Period.days(first, last))
    daily = out.store("channel_daily", _channel_daily(spark, tables_dir, first, last))
    out.store("channel_totals", tr.channel_period_totals(daily))
    return daily


def channel_period_totals(spark: SparkSession, tables_dir: str, first: str = "2026-04-01",
                          last: str = "2026-04-30") -> DataFrame:
    """Daily totals of the selected channels plus an overall row summing daily counts."""
    return tr.channel_period_totals(_channel_daily(spark, tables_dir, first, last))


def traffic_daily_series(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Per day: conversations, users and push-opened sessions."""
    return tr.traffic_daily_series(Tables(spark, tables_dir).sessions, Period.of(month))


def kpi_upsert(spark: SparkSession, tables_dir: str, months: tuple[str, ...] = ("2026-03", "2026-04", "2026-04"),
               out_dir: str | None = None) -> DataFrame:
    """Loads D2-D6 for each month in turn into one indicator table and returns the table.

    Each month replaces its own (period, indicator) rows, so the repeated
    month at the end leaves the table unchanged.
    """
    out_dir = out_dir or scratch_path(spark, "kpi-upsert")
    for month in months:
        users_conversations_monthly(spark, tables_dir, month, out_dir=out_dir)
        push_opened_sessions_monthly(spark, tables_dir, month, out_dir=out_dir)
        push_reached_sessions_monthly(spark, tables_dir, month, out_dir=out_dir)
        push_messages_sent_monthly(spark, tables_dir, month, out_dir=out_dir)
    kpi_path = ReportStore(spark, out_dir, Period.of(months[0])).kpi_path
    return read_kpis(spark, kpi_path).select("period", "indicator", "value")


# ------------------------------------------------------------------ surveys

def _answers(t: Tables, p: Period) -> DataFrame:
    return sv.survey_answer_counts(sv.survey_rule_sessions(t.messages, p), t.codebook)


def _stored_answers(out: ReportStore, tables_dir: str, p: Period, survey: str) -> DataFrame:
    answers = _answers(Tables(out.spark, tables_dir), p)
    return out.store(f"{survey}_answers", answers.where(F.col("survey") == survey))


def survey_rule_sessions(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Distinct sessions per survey answer rule."""
    return sv.survey_rule_sessions(Tables(spark, tables_dir).messages, Period.of(month))


def survey_answer_counts(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Sessions per expected survey answer, zero-filled."""
    return _answers(Tables(spark, tables_dir), Period.of(month))


def effectiveness_survey_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                                 out_dir: str | None = None) -> DataFrame:
    """Effectiveness rate (D14)."""
    p = Period.of(month)
    out = ReportStore(spark, out_dir, p)
    result = out.store("effectiveness", sv.effectiveness(_stored_answers(out, tables_dir, p, "effectiveness"), p))
    out.indicators(result, {"D14": "rate"})
    return result


def effort_survey_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                          out_dir: str | None = None) -> DataFrame:
    """Customer effort score (D15)."""
    p = Period.of(month)
    out = ReportStore(spark, out_dir, p)
    result = out.store("effort", sv.effort_score(_stored_answers(out, tables_dir, p, "ces"), p))
    out.indicators(result, {"D15": "ces"})
    return result


def satisfaction_survey_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                                out_dir: str | None = None) -> DataFrame:
    """Customer satisfaction rate (D16)."""
    p = Period.of(month)
    out = ReportStore(spark, out_dir, p)
    result = out.store("satisfaction", sv.satisfaction_rate(_stored_answers(out, tables_dir, p, "csat"), p))
    out.indicators(result, {"D16": "csat"})
    return result


def survey_subtotals(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Positive and negative counts per flow with subtotals and totals."""
    return sv.survey_subtotals(_answers(Tables(spark, tables_dir), Period.of(month)))


def survey_scores(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """The three survey scores from one pass over the answers."""
    p = Period.of(month)
    return sv.survey_scores(_answers(Tables(spark, tables_dir), p), p)


def blended_effectiveness(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                          web_rate: float = 0.8017, web_responses: int = 25478) -> DataFrame:
    """Response-weighted effectiveness of the bot and the web channel."""
    p = Period.of(month)
    bot = sv.effectiveness(_answers(Tables(spark, tables_dir), p), p).select(
        F.lit("bot").alias("channel"), (F.col("yes") + F.col("no")).alias("responses"), "rate")
    web = spark.createDataFrame([("web", int(web_responses), float(web_rate))],
                                "channel string, responses bigint, rate double")
    return sv.blended_rate(bot.unionByName(web))


def survey_score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verbal rating of every month's effort and satisfaction scores."""
    t = Tables(spark, tables_dir)
    return sv.score_bands(sv.answers_by_month(t.messages, t.codebook))


def channel_effectiveness_monthly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Effectiveness of the bot and all other service channels, weighted by responses, for every period on record."""
    t = Tables(spark, tables_dir)
    result = sv.channel_effectiveness(t.read("channel_rates"), sv.answers_by_month(t.messages, t.codebook))
    return store_all_periods(result, os.path.join(out_dir or scratch_path(spark, "report"), "channel_effectiveness"))


# ------------------------------------------------------------------ non-understanding

def _understanding(spark: SparkSession, tables_dir: str, month: str | Period,
                   threshold: float = un.LOW_CONFIDENCE_THRESHOLD) -> un.UnderstandingRun:
    t = Tables(spark, tables_dir)
    rules = t.rules()
    return un.UnderstandingRun(t.messages, t.sessions, t.user_vars, t.searches, t.responses, t.buttons,
                               rules.get("tester"), rules.one("invalid_letter_rule"),
                               rules.one("none_of_these_intent"), Period.of(month), threshold)


def engaged_user_messages(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """In-period messages of engaged non-tester users."""
    return _understanding(spark, tables_dir, month).engaged


def message_dedupe(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Engaged users' messages without repeats within the same second."""
    return _understanding(spark, tables_dir, month).deduped


def sender_run_collapse(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Last message of each same-sender run per session."""
    return _understanding(spark, tables_dir, month).collapsed


def next_bot_rule(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """The bot's next rule after each user text message, with the invalid-letter flag."""
    return _understanding(spark, tables_dir, month).letters


def message_best_score(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Best in-period search score of each in-period message."""
    t = Tables(spark, tables_dir)
    return un.message_best_score(t.messages, t.searches, Period.of(month))


def search_with_response(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """In-period searches with shown intent and in-period response."""
    return _understanding(spark, tables_dir, month).reactions


def clicked_searches(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Searches where the user clicked a shown intent."""
    return un.clicked_searches(_understanding(spark, tables_dir, month).reactions)


def one_shot_buttons(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """One-shot button answers of non-testers, one per button event."""
    return un.one_shot_buttons(_understanding(spark, tables_dir, month).one_shot_raw)


def unresolved_searches(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Searches whose message had neither a click nor a one-shot answer."""
    run = _understanding(spark, tables_dir, month)
    return un.unresolved_searches(run.reactions, run.one_shot_raw)


def low_confidence_searches(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                            threshold: float = un.LOW_CONFIDENCE_THRESHOLD) -> DataFrame:
    """Unresolved searches split at the confidence threshold."""
    run = _understanding(spark, tables_dir, month)
    return un.low_confidence_searches(un.unresolved_searches(run.reactions, run.one_shot_raw), threshold)


def outcome_labels(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Outcome labels of the cohort's searched and answered messages."""
    return _understanding(spark, tables_dir, month).labels


def outcome_counts_per_user(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """User x outcome matrix."""
    return _understanding(spark, tables_dir, month).matrix


def outcome_mean_shares(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Mean over users of each outcome share."""
    return _understanding(spark, tables_dir, month).shares


def non_understanding_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                              out_dir: str | None = None) -> DataFrame:
    """Non-understanding rate (D13) and companion rates."""
    run = _understanding(spark, tables_dir, month)
    out = ReportStore(spark, out_dir, run.p)
    shares = out.store("outcome_shares", un.outcome_mean_shares(out.store("outcome_matrix", run.matrix)))
    result = out.store("understanding_summary", un.understanding_kpis(shares, run.p), fmt="json")
    out.indicators(result, {"D13": "d13"})
    return result


def misunderstood_texts_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """The user texts behind the non-understanding rate, and how often the bot fails on them."""
    t = Tables(spark, tables_dir)
    # Read twice: for the ids to look up and for the counts.
    labels = materialize(_understanding(spark, tables_dir, month).labels)
    return tp.misunderstood_texts(labels, t.messages, t.rules().get("stopword"))


def cleaning_funnels_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """What each cleaning stage of the content ranking and of the non-understanding rate removes."""
    t, rules, _, days, winners = _content_inputs(spark, tables_dir, month)
    contents = ct.content_funnel(days, winners, rules.get("content_exclude_pattern"), rules.get("content_exclude_name"))
    return contents.unionByName(un.message_funnel(t.messages, _understanding(spark, tables_dir, month)))


def message_extract_load(spark: SparkSession, tables_dir: str, since: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """The raw message extract with its declared schema, from an optional lower time bound, stored by month."""
    path = os.path.join(tables_dir, "bot_messages.parquet")
    result = extracts.load_message_extract(spark, path, since=since, fmt="parquet")
    return extracts.store_message_extract(
        result, os.path.join(out_dir or scratch_path(spark, "extract"), "messages_by_month"))


def message_extract_csv_load(spark: SparkSession, tables_dir: str, since: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """The delimited message exports as a typed table stored by month.

    Table ``load_report`` beside it tells how many records were read and how many are kept.
    """
    root = out_dir or scratch_path(spark, "extract")
    records = extracts.parse_message_exports(Tables(spark, tables_dir).read("message_exports"))
    seen = Observation("records")
    kept = extracts.since_time(records.observe(seen, F.count(F.lit(1)).alias("rows_read")), since)
    stored = extracts.store_message_extract(kept, os.path.join(root, "exported_messages_by_month"))
    report = stored.agg(F.count("*").alias("rows_kept")).select(F.lit(seen.get["rows_read"]).alias("rows_read"), "rows_kept")
    report.write.mode("overwrite").parquet(os.path.join(root, "load_report"))
    return stored


# ------------------------------------------------------------------ topics

def _topic_inputs(spark: SparkSession, tables_dir: str, month: str):
    """Period, rule lists, selected texts, cleaned texts and classified messages of one month."""
    t = Tables(spark, tables_dir)
    rules = t.rules()
    taxonomy = tp.read_taxonomy(t.taxonomy)
    p = Period.month(month)
    selected = tp.selected_user_texts(t.messages, p)
    texts = tp.drop_junk(selected, rules.get("junk_prefix"))
    classified = tp.classify_messages(texts, rules.get("stopword"), taxonomy, rules.one("fallback_topic"))
    return p, rules, selected, texts, classified


def user_text_messages(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Cleaned user text messages of the month and the one before."""
    return _topic_inputs(spark, tables_dir, month)[3]


def classified_messages(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """User texts with cleaned text and topic."""
    return _topic_inputs(spark, tables_dir, month)[4]


def topic_mom(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Messages per topic in the month and the one before."""
    p, _, _, _, classified = _topic_inputs(spark, tables_dir, month)
    return tp.topic_mom(classified, p)


def message_mom(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, min_count: int = 10) -> DataFrame:
    """Month-over-month comparison of frequent cleaned texts."""
    p, _, _, _, classified = _topic_inputs(spark, tables_dir, month)
    return tp.message_mom(classified, p, min_count)


def top_messages(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, k: int | None = 10000) -> DataFrame:
    """Most frequent cleaned texts."""
    return tp.top_messages(materialize(_topic_inputs(spark, tables_dir, month)[4].select("clean")), k)


def top_unclassified(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, k: int | None = 100) -> DataFrame:
    """Most frequent cleaned texts of the fallback topic."""
    _, rules, _, _, classified = _topic_inputs(spark, tables_dir, month)
    return tp.top_unclassified(materialize(classified.select("topic", "clean")), rules.one("fallback_topic"), k)


def top_movers(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, k: int = 3,
               min_count: int = 100) -> DataFrame:
    """Largest rises and falls per topic."""
    p, _, _, _, classified = _topic_inputs(spark, tables_dir, month)
    return tp.top_movers(classified, p, k, min_count)


def topic_ranking(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, k: int | None = 10) -> DataFrame:
    """Top topics of the month."""
    p, rules, _, _, classified = _topic_inputs(spark, tables_dir, month)
    return tp.topic_ranking(tp.topic_mom(classified, p), rules.get("topic_rank_exclude"), k)


def topic_filter_funnel(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Rows in and out of each cleaning stage."""
    _, rules, selected, _, _ = _topic_inputs(spark, tables_dir, month)
    return tp.filter_funnel(selected, rules.get("junk_prefix"), rules.get("stopword"))


def topic_trend_labels(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Display labels of the topic comparison."""
    p, _, _, _, classified = _topic_inputs(spark, tables_dir, month)
    return tp.topic_trend_labels(tp.topic_mom(classified, p), p)


def topic_history_monthly(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          since: dt.date | None = None) -> DataFrame:
    """The comparison of topics with the month before, for every month on record, from stored text counts.

    The counts in ``out_dir`` take in the messages once for every version of their table. With ``since``, only
    messages of sessions from that day on are read, such as those of the new month. Other cleaning rules start new counts.
    """
    t = Tables(spark, tables_dir)
    rules = t.rules()
    cleaning = rules.get("junk_prefix"), rules.get("stopword")
    rules_id = hashlib.sha256(repr(cleaning).encode()).hexdigest()[:16]
    counts = TextCounts(spark, os.path.join(out_dir or scratch_path(spark, "report"), "text_counts", rules_id))
    version = table_version(spark, os.path.join(tables_dir, "bot_messages.parquet"), os.path.join(tables_dir, "bot_messages"))
    counts.take(tp.dated_texts(t.messages, *cleaning, since), f"{version} since {since}")
    return tp.topic_history(counts.counts(), tp.read_taxonomy(t.taxonomy), rules.one("fallback_topic"))


CHAT_LINK_BASE = "https://chat.example.invalid/history/"


def topic_trends_monthly(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH,
                         out_dir: str | None = None, chat_link_base: str = CHAT_LINK_BASE) -> DataFrame:
    """The monthly topic report: writes every table of it and returns the ranking text."""
    p, rules, _, _, classified = _topic_inputs(spark, tables_dir, month)
    out = ReportStore(spark, out_dir, p)
    classified = out.store("classified_messages", tp.with_chat_link(classified, chat_link_base))
    mom = out.store("topic_mom", tp.topic_mom(classified, p))
    out.store("top_messages", tp.top_messages(classified, 10000))
    out.store("top_unclassified", tp.top_unclassified(classified, rules.one("fallback_topic"), 100))
    out.store("message_mom", tp.message_mom(classified, p, 10))
    out.store("top_movers", tp.top_movers(classified, p, 3, 100))
    ranking = tp.topic_ranking(mom, rules.get("topic_rank_exclude"), 10)
    return out.store("topic_ranking_text", tp.ranking_text(ranking, p))


# ------------------------------------------------------------------ contents

def content_next_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where users go from each content: the next one in the session, or the end of the conversation."""
    return journeys.content_next_steps(Tables(spark, tables_dir).messages)


def log_quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repeated, late, incomplete and unlinked rows of the log tables.

    The failing rows of each check go to a table of its name in ``out_dir/quarantine``, which the next run replaces.
    An empty table or a missing column is an error.
    """
    tables = Tables(spark, tables_dir)
    read = log_quality.rows_per_table(tables)
    root = os.path.join(out_dir or scratch_path(spark, "report"), "quarantine")
    found = []
    for name, check in log_quality.CHECKS.items():
        path = os.path.join(root, name)
        rows = tables.read(check.table)
        check.failing(rows, tables).write.mode("overwrite").parquet(path)
        failed = spark.read.schema(rows.schema).parquet(path).count()
        found.append((name, read[check.table], failed, failed / read[check.table]))
    return spark.createDataFrame(found, "check_name string, rows_read long, rows_failed long, share double")


def _content_inputs(spark: SparkSession, tables_dir: str, month: str | Period):
    t = Tables(spark, tables_dir)
    rules = t.rules()
    p = Period.of(month)
    # A few rows per rule and day, read many times by what follows.
    days = materialize(ct.rule_days(t.messages, p))
    winners = ct.daily_family_winner(days, rules.get("content_exclude_pattern"), rules.get("content_exclude_name"),
                                     rules.get("content_preserve"))
    return t, rules, p, days, winners


def _display_names(spark: SparkSession, t: Tables, rules: RuleLists, winners: DataFrame) -> DataFrame:
    manual = spark.createDataFrame(rules.manual_names, "item string, label string")
    return ct.content_display_names(winners, manual, ct.code_descriptions(t.catalog), ct.name_topic_lookup(t.catalog))


def topic_dimension(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Rules seen in the month with their topic path and last segment."""
    return ct.topic_dimension(Tables(spark, tables_dir).messages, Period.of(month))


def code_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow code descriptions from catalogue topics."""
    return ct.code_descriptions(Tables(spark, tables_dir).catalog)


def name_topic_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lookup from intent name to topic."""
    return ct.name_topic_lookup(Tables(spark, tables_dir).catalog)


def pattern_hit_audit(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Rule days removed by each exclusion pattern."""
    _, rules, _, days, _ = _content_inputs(spark, tables_dir, month)
    return ct.pattern_hit_audit(days, rules.get("content_exclude_pattern"))


def daily_family_winner(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Daily winner of each rule family plus preserved rules."""
    return _content_inputs(spark, tables_dir, month)[4]


def content_daily_series(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Sessions per day over the daily winners, with a total row."""
    return ct.content_daily_series(_content_inputs(spark, tables_dir, month)[4])


def content_totals(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Sessions per content rule with rule count and grand total."""
    return ct.content_totals(_content_inputs(spark, tables_dir, month)[4])


def period_family_winner(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                         prefixes: tuple[str, ...] = (), since: str | None = None) -> DataFrame:
    """Keeps only the largest rule per listed prefix."""
    _, _, p, _, winners = _content_inputs(spark, tables_dir, month)
    since_d = dt.date.fromisoformat(since) if since else None
    return ct.period_family_winner(ct.rule_totals(winners), list(prefixes), since_d, p)


def content_display_names(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Display name of every triggered content rule."""
    t, rules, _, _, winners = _content_inputs(spark, tables_dir, month)
    return _display_names(spark, t, rules, winners)


def content_rank_exclusions(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Positions listed rules would have held before removal from the ranking."""
    _, rules, _, _, winners = _content_inputs(spark, tables_dir, month)
    return ct.rank_exclusions(ct.rule_totals(winners), rules.get("content_rank_exclude"))


def _top_contents(spark, tables_dir, month, k):
    t, rules, p, days, winners = _content_inputs(spark, tables_dir, month)
    ranking = ct.top_contents(ct.rule_totals(winners), rules.get("content_rank_exclude"),
                              _display_names(spark, t, rules, winners), k)
    return t, rules, p, days, winners, ranking


def top_contents_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH, k: int | None = 10,
                         out_dir: str | None = None) -> DataFrame:
    """The most triggered contents of the month (D11)."""
    _, rules, p, days, winners, ranking = _top_contents(spark, tables_dir, month, k)
    out = ReportStore(spark, out_dir, p)
    ranking = out.store("content_ranking", ranking)
    out.store("content_daily", ct.content_daily_series(winners))
    out.store("content_pattern_audit", ct.pattern_hit_audit(days, rules.get("content_exclude_pattern")))
    # The indicator's text lists the first ten contents, also where the ranking holds more.
    out.indicators(ct.ranking_text(ranking.where(F.col("rank") <= 10)), {"D11": "text"})
    return ranking


def content_exclusion_effect(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Each content's place in the ranking with the exclusion lists off and on."""
    _, rules, _, days, _ = _content_inputs(spark, tables_dir, month)
    return ct.exclusion_effect(days, rules.get("content_exclude_pattern"), rules.get("content_exclude_name"),
                               rules.get("content_preserve"), rules.get("content_rank_exclude"))


def content_ranking_full(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Every triggered content of the month ranked, with display names and shares.

    The same ranking as the dashboard's top ten, over all rules; ranks come
    from a range-partitioned sort, never from a single-task window.
    """
    return _top_contents(spark, tables_dir, month, None)[5]


def top_contents_text(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """The content ranking folded into one dashboard text."""
    return ct.ranking_text(_top_contents(spark, tables_dir, month, 10)[5])


# ------------------------------------------------------------------ catalogue

def _conformed(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return cat.conform_snapshots(t.catalog), t.rules().get("catalog_exclude_path_prefix")


def catalog_snapshot_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current and previous catalogue snapshots, with parsed flags."""
    conformed, _ = _conformed(spark, tables_dir)
    result = conformed.drop("bot_says")
    path = os.path.join(out_dir or scratch_path(spark, "report"), "catalog_snapshots")
    result.write.mode("overwrite").partitionBy("role").parquet(path)
    return spark.read.schema(result.schema).parquet(path).select(result.columns)


def catalog_export_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw exports of the catalogue as one typed table stored by snapshot.

    Beside it, ``damaged_records`` holds what could not be read and ``incomplete_files`` the files that lack a column.
    """
    root = out_dir or scratch_path(spark, "extract")
    parsed = materialize(parse_exports(Tables(spark, tables_dir).read("catalog_exports")))
    parsed.where("damaged").select("file", "row_no", "record").write.mode("overwrite").parquet(
        os.path.join(root, "damaged_records"))
    parsed.where(F.size("missing") > 0).select("file", "missing").distinct().write.mode("overwrite").parquet(
        os.path.join(root, "incomplete_files"))
    result = parsed.where("not damaged").drop("file", "damaged", "missing", "record")
    path = os.path.join(root, "catalog_by_snapshot")
    result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(path)
    return spark.read.schema(result.schema).parquet(path).select(result.columns)


def topic_usage_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                        out_dir: str | None = None) -> DataFrame:
    """What users asked about, by the topic that each content had when it was triggered."""
    root = out_dir or scratch_path(spark, "report")
    path = os.path.join(root, "catalog_history")
    history = cat.topic_history(catalog_export_load(spark, tables_dir, root))
    history.write.mode("overwrite").parquet(path)
    return cat.topic_usage(Tables(spark, tables_dir).messages, spark.read.schema(history.schema).parquet(path),
                           Period.of(month))


def catalog_usage_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH) -> DataFrame:
    """Catalogue contents never used, and triggered contents that are switched off or missing from it."""
    t = Tables(spark, tables_dir)
    return cat.catalog_usage(t.catalog, t.messages, Period.of(month))


def catalog_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct intents and topics per snapshot role."""
    return cat.catalog_inventory(_conformed(spark, tables_dir)[0])


def catalog_relevant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relevant intents and topics per role and content kind."""
    return cat.catalog_relevant_counts(*_conformed(spark, tables_dir))


def catalog_intent_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, removed and common relevant intents."""
    return cat.key_diff(*_conformed(spark, tables_dir), "id")


def catalog_topic_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, removed and common relevant topics."""
    return cat.key_diff(*_conformed(spark, tables_dir), "topic")


def catalog_modified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common intents whose reply length changed by more than five characters."""
    return cat.catalog_modified(*_conformed(spark, tables_dir))


def catalog_report(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                   out_dir: str | None = None) -> DataFrame:
    """Active topics (D7), relevant topics (D8) and change counts."""
    conformed, prefixes = _conformed(spark, tables_dir)
    out = ReportStore(spark, out_dir, Period.of(month))
    out.store("catalog_inventory", cat.catalog_inventory(conformed))
    out.store("catalog_relevant", cat.catalog_relevant_counts(conformed, prefixes))
    out.store("catalog_intent_diff", cat.key_diff(conformed, prefixes, "id"))
    out.store("catalog_topic_diff", cat.key_diff(conformed, prefixes, "topic"))
    return _stored_report(out, conformed, prefixes)


def _stored_report(out: ReportStore, conformed: DataFrame, prefixes: list[str]) -> DataFrame:
    result = out.store("catalog_report", cat.catalog_report(conformed, prefixes))
    out.indicators(result, {"D7": "active_topics", "D8": "relevant_topics"})
    return result


def catalog_report_from_exports(spark: SparkSession, exports: str | list[str], tables_dir: str,
                                month: str | Period = DEFAULT_MONTH, sep: str = "\t", snapshot_pattern: str | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """The catalogue report read straight from raw export files instead of the catalogue table.

    ``exports`` are files, folders or globs of delimited exports (see
    ``parlastat.sources.catalog_exports``); the business-rule lists come from
    ``tables_dir``.
    """
    catalog = read_catalog_exports(spark, exports, sep=sep, snapshot_pattern=snapshot_pattern)
    conformed = cat.conform_snapshots(catalog)
    prefixes = Tables(spark, tables_dir).rules().get("catalog_exclude_path_prefix")
    out = ReportStore(spark, out_dir, Period.of(month))
    out.store("catalog_snapshots", conformed.drop("bot_says"))
    return _stored_report(out, conformed, prefixes)


# ------------------------------------------------------------------ availability

def availability_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability extracted from each stored status page."""
    return av.availability_by_page(Tables(spark, tables_dir).status_pages)


def availability_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                         out_dir: str | None = None) -> DataFrame:
    """Availability of the month (D17)."""
    p = Period.of(month)
    out = ReportStore(spark, out_dir, p)
    pages = av.availability_by_page(Tables(spark, tables_dir).status_pages)
    result = out.store("availability", av.availability_monthly(pages, p))
    out.indicators(result, {"D17": "availability"})
    return result


# ------------------------------------------------------------------ dashboard

@dataclass(frozen=True)
class IndicatorGroup:
    """Indicators that are computed together.

    ``compute`` gives at most one row with a column per indicator: a number, or a string for a text.
    """

    codes: tuple[str, ...]
    tables: tuple[str, ...]
    compute: Callable[[SparkSession, str, Period], DataFrame]


def _column(name: str, code: str):
    return F.col(name).alias(code)


def _traffic_indicators(spark, tables_dir, p):
    found = tr.users_and_conversations(Tables(spark, tables_dir).sessions, p)
    return found.select(_column("conversations", "D2"), _column("users", "D3"))


def _opened_indicator(spark, tables_dir, p):
    causes = tr.sessions_by_start_cause(Tables(spark, tables_dir).sessions, p)
    return causes.where(F.col("starting_cause") == tr.PUSH_CAUSE).select(_column("sessions", "D4"))


def _reached_indicator(spark, tables_dir, p):
    return tr.sessions_reached(Tables(spark, tables_dir).messages, p).select(_column("sessions_reached", "D5"))


def _sent_indicator(spark, tables_dir, p):
    t = Tables(spark, tables_dir)
    return tr.push_messages_sent(t.delivery_events, t.messages, p).select(_column("push_messages", "D6"))


def _catalog_indicators(spark, tables_dir, p):
    report = cat.catalog_report(*_conformed(spark, tables_dir))
    return report.select(_column("active_topics", "D7"), _column("relevant_topics", "D8"))


def _contents_indicator(spark, tables_dir, p):
    return ct.ranking_text(_top_contents(spark, tables_dir, p, 10)[5]).select(_column("text", "D11"))


def _understanding_indicator(spark, tables_dir, p):
    return _understanding(spark, tables_dir, p).kpis.select(_column("d13", "D13"))


def _survey_indicators(spark, tables_dir, p):
    scores = sv.survey_scores(_answers(Tables(spark, tables_dir), p), p)
    names = {"D14": "effectiveness", "D15": "ces", "D16": "csat"}
    return scores.agg(*[F.max(F.when(F.col("survey") == name, F.col("score"))).alias(code) for code, name in names.items()])


def _availability_indicator(spark, tables_dir, p):
    pages = av.availability_by_page(Tables(spark, tables_dir).status_pages)
    return av.availability_monthly(pages, p).select(_column("availability", "D17"))


INDICATOR_GROUPS = (
    IndicatorGroup(("D13",), ("bot_messages", "bot_sessions", "user_vars", "intent_searches", "search_responses",
                              "search_buttons", "bot_lists"), _understanding_indicator),
    IndicatorGroup(("D11",), ("bot_messages", "rule_catalog", "bot_lists"), _contents_indicator),
    IndicatorGroup(("D2", "D3"), ("bot_sessions",), _traffic_indicators),
    IndicatorGroup(("D4",), ("bot_sessions",), _opened_indicator),
    IndicatorGroup(("D5",), ("bot_messages",), _reached_indicator),
    IndicatorGroup(("D6",), ("bot_messages", "delivery_events"), _sent_indicator),
    IndicatorGroup(("D7", "D8"), ("rule_catalog", "bot_lists"), _catalog_indicators),
    IndicatorGroup(("D14", "D15", "D16"), ("bot_messages", "survey_codebook"), _survey_indicators),
    IndicatorGroup(("D17",), ("status_pages",), _availability_indicator),
)
#: Groups computed at the same time, so that their small stages fill the cluster together.
GROUPS_AT_ONCE = 4


def _measure(spark: SparkSession, tables_dir: str, p: Period, groups: Iterable[IndicatorGroup] = INDICATOR_GROUPS,
             inputs: dict[IndicatorGroup, str] | None = None) -> list[Measured]:
    """The indicators of a period. One that fails or lacks a table has no value, and takes no other with it."""
    def run(group: IndicatorGroup) -> list[Measured]:
        try:
            row = group.compute(spark, tables_dir, p).first()
        except Exception as problem:
            log.warning("no %s for %s: %s", ", ".join(group.codes), p.start, str(problem).split("\n")[0])
            return [Measured(code) for code in group.codes]
        found = row.asDict() if row else {}
        version = (inputs or {}).get(group)
        return [Measured(code, None, found[code] or None, version) if isinstance(found.get(code), str)
                else Measured(code, None if found.get(code) is None else float(found[code]), None, version)
                for code in group.codes]

    with ThreadPoolExecutor(GROUPS_AT_ONCE) as pool:
        return [m for found in pool.map(inheritable_thread_target(spark)(run), groups) for m in found]


def _log_periods(spark: SparkSession, tables_dir: str, path: str, periods: list[Period],
                 versions: dict[str, str]) -> None:
    """Appends a run for every period to the log at ``path``, with the indicators whose tables have changed since."""
    inputs = {g: " ".join([__version__, *(versions[name] for name in g.tables)]) for g in INDICATOR_GROUPS}
    # One row per period and indicator.
    latest = db.latest_values(read_runs(spark, path), "inputs").select("period", "indicator", "inputs").collect()
    known = {(r["period"], r["indicator"]): r["inputs"] for r in latest}
    for p in periods:
        stale = [g for g in INDICATOR_GROUPS if any(known.get((p.start, code)) != inputs[g] for code in g.codes)]
        if stale:
            append_run(spark, path, p.start, _measure(spark, tables_dir, p, stale, inputs))


def _versions(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    names = sorted({name for g in INDICATOR_GROUPS for name in g.tables})
    return {name: table_version(spark, os.path.join(tables_dir, f"{name}.parquet"), os.path.join(tables_dir, name))
            for name in names}


def monthly_report_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Computes the indicators of every month with sessions into the run log, and the dashboards from that log alone.

    A further run into the same ``out_dir`` computes only indicators whose tables have changed; without new data it
    reads no table but the log.
    """
    root = out_dir or scratch_path(spark, "report")
    path, versions = os.path.join(root, "kpi_runs.parquet"), _versions(spark, tables_dir)
    months = remembered(spark, os.path.join(root, "months", f"version={versions['bot_sessions']}"), "period date",
                        lambda: tr.months_with_sessions(Tables(spark, tables_dir).sessions)).collect()
    _log_periods(spark, tables_dir, path, [Period.month(m) for m in sorted(r["period"] for r in months)], versions)
    boards = db.stored_dashboards(read_runs(spark, path)).drop("run_at")
    return store_all_periods(boards, os.path.join(root, "dashboard"))


def kpi_dashboard_monthly(spark: SparkSession, tables_dir: str, month: str | Period = DEFAULT_MONTH,
                          out_dir: str | None = None) -> DataFrame:
    """The sixteen-row indicator table of the month."""
    p = Period.of(month)
    values = [(m.indicator, m.value, m.text) for m in _measure(spark, tables_dir, p)]
    board = db.kpi_dashboard(spark, spark.createDataFrame(values, "code string, value double, text_value string"))
    # A handful of rows; the stored table keeps their order in one file.
    return ReportStore(spark, out_dir, p).store("dashboard", board.coalesce(1))


def range_kpi_dashboard(spark: SparkSession, tables_dir: str, first: str = "2026-03-20", last: str = "2026-04-10",
                        month: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The indicator table of any range of days, such as a campaign across a month end.

    Both days belong to the range. It wins over ``month``, which counts only where a day is missing.
    """
    period = Period.days(first, last) if first and last else Period.of(month)
    return kpi_dashboard_monthly(spark, tables_dir, period, out_dir)


def kpi_completeness(spark: SparkSession, tables_dir: str, months: tuple[str, ...] = ("2026-03", "2026-04"),
                     out_dir: str | None = None) -> DataFrame:
    """Present and missing indicators per period, by the run log in ``out_dir`` after bringing it up to date."""
    path = os.path.join(out_dir or scratch_path(spark, "report"), "kpi_runs.parquet")
    periods = [Period.month(month) for month in months]
    _log_periods(spark, tables_dir, path, periods, _versions(spark, tables_dir))
    boards = db.stored_dashboards(read_runs(spark, path))
    return db.kpi_completeness(boards.where(F.col("period").isin([p.start for p in periods])))


def latest_kpi_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each indicator's value in each period as the latest report run stored it."""
    return db.latest_values(whole_runs(Tables(spark, tables_dir).read("kpi_runs")))


def stored_kpi_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The indicator tables of all periods from stored values; no message or session is read.

    ``tables_dir`` may be the ``out_dir`` of the report jobs, which append their runs there.
    """
    boards = db.stored_dashboards(whole_runs(Tables(spark, tables_dir).read("kpi_runs")))
    return store_all_periods(boards, os.path.join(out_dir or scratch_path(spark, "report"), "dashboard"))
