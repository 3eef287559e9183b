"""Content ranking: which bot contents were triggered most in the month.

Messages are first reduced to rule days - distinct sessions per date and rule
- which is the only step that reads the message table. Exclusion lists, the
daily winner of each rule family, totals, exclusions from the ranking and the
display names all run on that small aggregate. Display names come from manual
names, flow-code descriptions and the catalogue, joined as lookups that AQE
broadcasts when they are small at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlastat.functions.keys import rule_family
from parlastat.functions.labels import dotted_thousands
from parlastat.functions.text import contains_any_ignore_case, regex_quote
from parlastat.operators.dedupe import asc, desc_num, desc_ts, keep_first
from parlastat.operators.funnel import funnel
from parlastat.operators.ranking import top_k
from parlastat.operators.totals import with_total_row
from parlastat.period import Period

# A flow code: 2-4 capitals, 2 digits, 'CUX', 2 digits.
FLOW_CODE = r"[A-Z]{2,4}\d{2}CUX\d{2}"
WHOLE_CODE = rf"\b{FLOW_CODE}\b"
MISSING_NAME = "[NOMBRE AMIGABLE FALTANTE]"


def rule_days(messages: DataFrame, p: Period) -> DataFrame:
    """Distinct sessions per (date of message, rule name) for in-period messages with a rule."""
    rows = messages.where(p.contains(F.col("creation_time")) & F.col("rule_name").isNotNull())
    return (rows.groupBy(F.to_date("creation_time").alias("date"), "rule_name")
            .agg(F.count_distinct("session_id").alias("sessions")))


def topic_dimension(messages: DataFrame, p: Period) -> DataFrame:
    """Distinct (rule, path, last path segment) of in-period non-push rules; null paths become ''."""
    rows = messages.where(p.contains(F.col("creation_time")) & F.col("rule_name").isNotNull()
                          & ~F.col("rule_name").contains("push") & ~F.col("rule_name").contains("PUSH"))
    path = F.coalesce(F.col("topic_path"), F.lit(""))
    return rows.select("rule_name", path.alias("topic_path"),
                       F.substring_index(path, "/", -1).alias("segment")).distinct()


def pattern_hit_audit(days: DataFrame, patterns: list[str]) -> DataFrame:
    """Rule-day rows matched by each exclusion pattern (case-insensitive), in one pass; zero hits omitted."""
    if not patterns:
        return days.sparkSession.createDataFrame([], "pattern string, hits bigint")
    hits = days.agg(*[F.count_if(F.col("rule_name").rlike("(?iu)" + regex_quote(pt))).alias(f"h{i}")
                      for i, pt in enumerate(patterns)])
    pairs = F.array(*[F.struct(F.lit(pt).alias("pattern"), F.col(f"h{i}").cast("long").alias("hits"))
                      for i, pt in enumerate(patterns)])
    return hits.select(F.inline(pairs)).where(F.col("hits") > 0)


def exclude_rules(days: DataFrame, patterns: list[str], names: list[str]) -> DataFrame:
    """Drops rules containing any pattern (ignoring case) and rules named exactly in ``names``."""
    kept = days.where(~contains_any_ignore_case(F.col("rule_name"), patterns))
    if names:
        kept = kept.where(~F.coalesce(F.col("rule_name").isin(names), F.lit(False)))
    return kept


def daily_family_winner(days: DataFrame, patterns: list[str], names: list[str], preserve: list[str]) -> DataFrame:
    """Per family and date, the rule with most sessions (ties: smaller name), plus all preserved rules' rows."""
    kept = exclude_rules(days, patterns, names).withColumn("family", rule_family("rule_name"))
    place = F.row_number().over(Window.partitionBy("family", "date").orderBy(F.desc("sessions"), F.asc("rule_name")))
    wins = (F.col("place") == 1) | F.col("rule_name").isin(preserve)
    return kept.withColumn("place", place).where(wins).select("date", "rule_name", "family", "sessions")


def content_funnel(days: DataFrame, winners: DataFrame, patterns: list[str], names: list[str]) -> DataFrame:
    """Rule days read, left after each exclusion list, and left as daily winners."""
    return funnel("contents", [(stage, df.agg(F.count("*"))) for stage, df in [
        ("rule_days", days), ("patterns", exclude_rules(days, patterns, [])),
        ("names", exclude_rules(days, patterns, names)), ("winners", winners)]])


def exclusion_effect(days: DataFrame, patterns: list[str], names: list[str], preserve: list[str],
                     rank_exclude: list[str]) -> DataFrame:
    """Each content's rank and sessions without and with the exclusion lists, and the list that excludes it."""
    def ranking(winners: DataFrame, excluded: list[str], suffix: str) -> DataFrame:
        totals = rule_totals(winners).where(~F.col("rule_name").isin(excluded))
        ranked = top_k(totals, [F.desc("sessions"), F.asc("rule_name")], None)
        return ranked.select("rule_name", F.col("rank").cast("int").alias(f"rank_{suffix}"),
                             F.col("sessions").alias(f"sessions_{suffix}"))

    off = ranking(daily_family_winner(days, [], [], preserve), [], "off")
    on = ranking(daily_family_winner(days, patterns, names, preserve), rank_exclude, "on")
    excluded_by = (F.when(contains_any_ignore_case(F.col("rule_name"), patterns), "pattern")
                   .when(F.col("rule_name").isin(names), "name").when(F.col("rule_name").isin(rank_exclude), "rank"))
    return off.join(on, "rule_name", "full").withColumn("excluded_by", excluded_by)


def content_daily_series(winners: DataFrame) -> DataFrame:
    """Sessions per day over the daily winners plus an overall row (null date)."""
    return with_total_row(winners, "date", "sessions")


def rule_totals(winners: DataFrame) -> DataFrame:
    return winners.groupBy("rule_name").agg(F.sum("sessions").cast("long").alias("sessions"))


def content_totals(winners: DataFrame) -> DataFrame:
    """Sessions per rule, with the number of rules and the grand total on every row."""
    totals = rule_totals(winners)
    n_rules = totals.select(F.count("*")).scalar()
    grand = totals.select(F.coalesce(F.sum("sessions"), F.lit(0))).scalar()
    return totals.select("rule_name", "sessions", n_rules.cast("long").alias("rules"), grand.cast("long").alias("total"))


def period_family_winner(totals: DataFrame, prefixes: list[str], since: dt.date | None, p: Period) -> DataFrame:
    """For each listed prefix keep only its rule with the largest total (when the period starts on/after ``since``).

    The winner per prefix is an aggregate; a rule matching several prefixes is
    dropped if it loses any of them.
    """
    base = totals.select("rule_name", "sessions")
    if not prefixes or (since is not None and p.start < since):
        return base
    prefix_arr = F.array(*[F.lit(x) for x in prefixes])
    pairs = base.select("rule_name", "sessions",
                        F.explode(F.filter(prefix_arr, lambda x: F.col("rule_name").startswith(x))).alias("prefix"))
    winners = keep_first(pairs, ["prefix"], desc_num("sessions") + asc("rule_name"), ["rule_name"]) \
        .withColumnRenamed("rule_name", "winner")
    losers = (pairs.join(winners, "prefix").where(F.col("winner") != F.col("rule_name"))
              .select("rule_name").distinct())
    return base.join(losers, "rule_name", "left_anti")


def code_descriptions(catalog: DataFrame) -> DataFrame:
    """Flow code -> description from catalogue topics; latest snapshot, then smallest row number."""
    topic = F.trim(F.col("topic"))
    code = F.regexp_extract(topic, WHOLE_CODE, 0)
    # Everything up to the code and the separators after it goes first; a topic may have nothing else.
    rest = F.regexp_replace(topic, rf"(?s)^.*?{WHOLE_CODE}\s*[-:.]*\s*", "")
    desc = F.regexp_replace(rest, r"[\s.,;:]+$", "")
    rows = catalog.select("snapshot", "row_no", code.alias("code"), desc.alias("description")) \
        .where((F.col("code") != "") & (F.col("description") != ""))
    best = keep_first(rows, ["code"], desc_ts("snapshot") + asc("row_no"),
                      ["description", "snapshot"])
    return best.select("code", "description", "snapshot")


def name_topic_lookup(catalog: DataFrame) -> DataFrame:
    """Trimmed intent name -> (topic, path); latest snapshot, then smallest row number."""
    rows = catalog.select("snapshot", "row_no", F.trim(F.col("name")).alias("name_key"), "topic", "topic_path") \
        .where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    best = keep_first(rows, ["name_key"], desc_ts("snapshot") + asc("row_no"),
                      ["topic", "topic_path"])
    return best.select("name_key", "topic", "topic_path")


def content_display_names(rules: DataFrame, manual: DataFrame, codes: DataFrame, names: DataFrame) -> DataFrame:
    """First hit of: manual name; 'rule - description' for a coded rule; catalogue topic; missing marker."""
    r = rules.select("rule_name").distinct()
    first_token = F.substring_index(F.col("rule_name"), " ", 1)
    r = r.withColumn("code", F.when(F.col("rule_name").contains(" ") & first_token.rlike("^" + FLOW_CODE + "$"),
                                    first_token))
    r = r.withColumn("name_key", F.trim(F.col("rule_name")))
    m = manual.select(F.col("item").alias("rule_name"), F.col("label").alias("manual_label")) \
        .dropDuplicates(["rule_name"])
    joined = (r.join(m, "rule_name", "left")
              .join(codes.select("code", "description"), "code", "left")
              .join(names.select("name_key", "topic", "topic_path"), "name_key", "left"))
    topic_ok = F.col("topic").isNotNull() & (F.col("topic") != "")
    topic_name = F.when(F.col("topic") == F.col("topic_path"),
                        F.concat(F.col("topic"), F.lit(" ["), F.col("rule_name"), F.lit("]"))).otherwise(F.col("topic"))
    display = F.coalesce(
        F.col("manual_label"),
        F.when(F.col("description").isNotNull(), F.concat(F.col("rule_name"), F.lit(" - "), F.col("description"))),
        F.when(topic_ok, topic_name),
        F.concat(F.col("rule_name"), F.lit(" " + MISSING_NAME)))
    return joined.select("rule_name", display.alias("display_name"))


def rank_exclusions(totals: DataFrame, listed: list[str]) -> DataFrame:
    """Position each listed rule would hold in the full ranking (sessions desc, name asc).

    Position = 1 + number of rules ahead of it. All listed rules are counted in
    one conditional aggregate over the totals, each against its own total read
    as a scalar subquery: no join, no global window.
    """
    spark = totals.sparkSession
    if not listed:
        return spark.createDataFrame([], "rule_name string, position int, sessions bigint, in_top10 boolean")
    own = [totals.where(F.col("rule_name") == F.lit(r)).select(F.max("sessions")).scalar() for r in listed]
    ahead = totals.agg(*[
        F.count_if((F.col("sessions") > s) | ((F.col("sessions") == s) & (F.col("rule_name") < F.lit(r))))
        .alias(f"a{i}") for i, (r, s) in enumerate(zip(listed, own))])
    rows = F.array(*[F.struct(F.lit(r).alias("rule_name"), (F.col(f"a{i}") + 1).cast("int").alias("position"),
                              s.cast("long").alias("sessions")) for i, (r, s) in enumerate(zip(listed, own))])
    return (ahead.select(F.inline(rows)).where(F.col("sessions").isNotNull())
            .dropDuplicates(["rule_name"])
            .withColumn("in_top10", F.col("position") <= 10))


def top_contents(totals: DataFrame, rank_exclude: list[str], display_names: DataFrame, k: int | None = 10) -> DataFrame:
    """Ranking without excluded rules, with display names and each rule's share of the remaining total."""
    remaining = totals.where(~F.col("rule_name").isin(rank_exclude)) if rank_exclude else totals
    grand = remaining.select(F.sum("sessions")).scalar()
    ranked = top_k(remaining, [F.col("sessions").desc(), F.col("rule_name").asc()], k)
    share = F.coalesce(F.try_divide(F.col("sessions").cast("double"), grand), F.lit(0.0))
    with_names = ranked.join(display_names, "rule_name", "left")
    return with_names.select(F.col("rank").cast("int"), "rule_name", "display_name",
                             F.col("sessions").cast("long"), share.alias("share"))


def ranking_text(ranking: DataFrame) -> DataFrame:
    """One row: 'rank- name: (491.135)' lines in rank order."""
    lines = F.sort_array(F.collect_list(F.struct("rank", "display_name", "sessions")))
    text = F.array_join(F.transform(lines, lambda r: F.concat(
        r["rank"].cast("string"), F.lit("- "), r["display_name"], F.lit(": ("), dotted_thousands(r["sessions"]), F.lit(")"))),
        "\n")
    return ranking.agg(F.coalesce(text, F.lit("")).alias("text"))
