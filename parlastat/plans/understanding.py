"""Non-understanding rate: how often the bot fails to understand its users.

The job follows the messages, searches and buttons of engaged, non-tester
users through one month:

* messages: cohort selection -> repeat removal -> sender-run collapse ->
  look-ahead to the bot's next rule (invalid menu letters);
* searches: shown intent -> left join of the in-period response ->
  one row per distinct reaction -> clicks and unresolved searches ->
  the low-confidence split;
* buttons: one-shot answers.

Every user message that was searched or answered gets one or more outcome
labels; per user the labels become shares, and the indicator is the
unweighted mean of those shares over users.

All shuffles are on session, search id, message id or user key. Joins of a
large side with a set of keys are semi or anti joins, so nothing fans out;
AQE turns them into broadcasts when the key set is small at run time and
splits skewed partitions otherwise.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlastat.functions.keys import ceil_to_second, partition_date, user_key
from parlastat.operators.dedupe import asc, desc_num, keep_first
from parlastat.operators.funnel import funnel
from parlastat.operators.sequence import HOUR, collapse_runs, hour_number, with_next
from parlastat.period import Period, ts_literal
from parlastat.session import materialize

CLICK_PREFIX = "RuleBuilder:"
LOW_CONFIDENCE_THRESHOLD = 5.36
ONE_SHOT_TYPES = ["oneShot", "oneShotSearch"]
OUTCOMES = ["one_shot", "click", "free_text", "abandoned", "none_of_these", "not_understood", "invalid_letter"]

ENGAGED_COLUMNS = ["id", "session_id", "creation_time", "session_creation_time", "msg_from",
                   "message_type", "message", "rule_name", "topic_path"]


def not_tester(key: Column, testers: list[str]) -> Column:
    """True for a non-null user key outside the tester list."""
    if not testers:
        return key.isNotNull()
    return key.isNotNull() & ~key.isin(testers)


# ---------------------------------------------------------------- messages

def engaged_user_messages(messages: DataFrame, sessions: DataFrame, user_vars: DataFrame,
                          testers: list[str], p: Period) -> DataFrame:
    """Distinct in-period messages of every engaged, non-tester user.

    A user is engaged when one of its in-period sessions has a variable row,
    a session row and a user message. All of that user's in-period sessions
    are kept, bot-only ones included. The rows carry ``second``, their time
    rounded up to the second, which the repeat removal groups on.

    The user-level test runs on the distinct list of in-period sessions, not
    on the message rows, so the heaviest user's messages never meet in one
    task. Messages are then shuffled once, by session and hour: the repeat removal,
    the sender-run collapse and the look-ahead that follow reuse that partitioning,
    and no session, however long, meets in one task.
    """
    msgs = messages.where(p.contains(F.col("session_creation_time")))
    # One row per session, stored because it is read twice.
    per_session = materialize(
        msgs.groupBy("session_id")
        .agg(F.max(F.coalesce(F.col("msg_from") == "user", F.lit(False))).alias("has_user"))
        .withColumn("user_key", user_key("session_id")))
    landed = sessions.where(p.contains(F.col("session_creation_time"))).select("session_id")
    with_vars = user_vars.where(p.contains(F.col("session_creation_time"))).select("session_id")
    qualifying = (per_session.where(F.col("has_user") & not_tester(F.col("user_key"), testers))
                  .join(landed, "session_id", "left_semi")
                  .join(with_vars, "session_id", "left_semi")
                  .select("user_key").distinct())
    engaged_sessions = per_session.join(qualifying, "user_key", "left_semi").select("session_id")
    second = ceil_to_second(F.col("creation_time"))
    # Copies share their id, session and time, hence their hour.
    rows = msgs.select(*ENGAGED_COLUMNS, second.alias("second"), hour_number(second).alias(HOUR))
    return (rows.join(engaged_sessions, "session_id", "left_semi").repartition("session_id", HOUR)
            .dropDuplicates(["session_id", HOUR, "second", "id"]).select(*ENGAGED_COLUMNS, "second", HOUR))


def dedupe_messages(engaged: DataFrame, p: Period) -> DataFrame:
    """First message per (session, second rounded up, sender, rule), earliest then smaller id."""
    if "second" not in engaged.columns:
        second = ceil_to_second(F.col("creation_time"))
        engaged = engaged.withColumns({"second": second, HOUR: hour_number(second)})
    rows = engaged.where(F.col("creation_time") >= ts_literal(p.start))
    kept = keep_first(rows, ["session_id", HOUR, "second", "msg_from", "rule_name"],
                      asc("creation_time") + asc("id"),
                      ["id", "creation_time", "message_type"])
    return kept.select("id", "session_id", "creation_time", HOUR, "second", "msg_from", "message_type", "rule_name")


def sender_run_collapse(deduped: DataFrame) -> DataFrame:
    """Of consecutive messages from one sender in a session, only the last."""
    return collapse_runs(deduped.drop("second"))


def next_bot_rule(collapsed: DataFrame, invalid_letter_rule: str | None) -> DataFrame:
    """For each user text message, the bot rule that answered it next (null if the next row is not the bot's)."""
    nxt = with_next(collapsed, ["msg_from", "rule_name"], name="nxt")
    next_rule = F.when(F.col("nxt.msg_from") == "bot", F.col("nxt.rule_name"))
    flagged = (F.coalesce(next_rule == F.lit(invalid_letter_rule), F.lit(False))
               if invalid_letter_rule is not None else F.lit(False))
    return (nxt.where((F.col("msg_from") == "user") & (F.col("message_type") == "Text"))
            .select(F.col("id").alias("message_id"), "session_id", next_rule.alias("next_rule"),
                    flagged.alias("invalid_letter")))


def message_best_score(messages: DataFrame, searches: DataFrame, p: Period) -> DataFrame:
    """Each in-period message id with its best in-period search score (aggregated before the join)."""
    ids = messages.where(p.contains(F.col("session_creation_time"))).select(F.col("id").alias("message_id")).distinct()
    best = (searches.where(p.contains(F.col("ts")))
            .groupBy("message_id").agg(F.max("results_score").alias("best_score")))
    return ids.join(best, "message_id", "left")


# ---------------------------------------------------------------- searches

def shown_intent(searches: DataFrame) -> DataFrame:
    """Shown id and name: the parent's when non-null and non-empty, else the candidate's (independently)."""
    return searches.withColumns({
        "shown_id": F.coalesce(F.nullif(F.col("parent_intent_id"), F.lit("")), F.col("results_intent_id")),
        "shown_name": F.coalesce(F.nullif(F.col("parent_intent_name"), F.lit("")), F.col("results_intent_name")),
    })


def search_with_response(searches: DataFrame, responses: DataFrame, p: Period) -> DataFrame:
    """In-period searches with their in-period response, one row per distinct reaction.

    The response's time bound sits on the response side of a left join, so a
    search answered after the period stays, unanswered. Among rows of one
    reaction the highest score wins (null lowest), then the smaller shown
    name, then the earliest response.
    """
    s = shown_intent(searches.where(p.contains(F.col("ts"))))
    r = (responses.where(p.contains(F.col("ts")))
         .select("id", F.col("ts").alias("response_ts"), "response_message", "response_intent_id"))
    joined = s.join(r, "id", "left")
    order = desc_num("results_score") + asc("shown_name") + asc("response_ts")
    kept = keep_first(joined, ["session_id", "ts", "id", "message", "shown_id", "response_message"], order,
                      ["message_id", "shown_name", "results_score", "response_intent_id"])
    return kept.select("id", "ts", "session_id", "message_id", "message", "shown_id", "shown_name",
                       "results_score", "response_message", "response_intent_id")


def is_click() -> Column:
    return F.coalesce(F.concat(F.lit(CLICK_PREFIX), F.col("shown_id")) == F.col("response_intent_id"), F.lit(False))


def clicked_searches(reactions: DataFrame) -> DataFrame:
    """One row per search id with a click: the click row with the highest score, then smaller shown id."""
    clicks = reactions.where(is_click())
    kept = keep_first(clicks, ["id"], desc_num("results_score") + asc("shown_id"),
                      ["session_id", "message_id", "shown_id"])
    return kept.select("id", "session_id", "message_id", "shown_id")


def one_shot_rows(buttons: DataFrame, testers: list[str], p: Period) -> DataFrame:
    """In-period one-shot button rows of non-testers, before one-per-event deduplication."""
    return buttons.where(
        p.contains_date(partition_date()) & p.contains(F.col("ts"))
        & F.col("message").isNotNull() & (F.col("message") != "")
        & not_tester(user_key("session_id"), testers)
        & F.coalesce(F.col("one_shot"), F.lit(False))
        & F.col("type").isin(ONE_SHOT_TYPES))


def one_shot_buttons(rows: DataFrame) -> DataFrame:
    """One row per button event id: earliest ts, then smallest result index."""
    kept = keep_first(rows, ["id"], asc("ts") + asc("results_index"), ["session_id", "message_id", "ts"])
    return kept.select("id", "session_id", "message_id", "ts")


def unresolved_searches(reactions: DataFrame, one_shot_raw: DataFrame) -> DataFrame:
    """Searches whose message had neither a click nor a one-shot answer, one row per search id.

    The excluded message ids are taken from click rows and one-shot rows
    before either is deduplicated; a null message id is never excluded.
    """
    excluded = (reactions.where(is_click()).select("message_id")
                .unionByName(one_shot_raw.select("message_id"))
                .where(F.col("message_id").isNotNull()).distinct())
    open_rows = reactions.join(excluded, "message_id", "left_anti")
    order = desc_num("results_score") + asc("shown_id")
    first = F.min(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)],
                           F.struct("session_id", "message_id", "response_message", "response_intent_id").alias("row")))
    per_id = open_rows.groupBy("id").agg(F.max("results_score").alias("best_score"), first.alias("first"))
    return per_id.select("id", "first.row.session_id", "first.row.message_id", "best_score",
                         "first.row.response_message", "first.row.response_intent_id")


def low_confidence_searches(unresolved: DataFrame, threshold: float = LOW_CONFIDENCE_THRESHOLD) -> DataFrame:
    """Flags unresolved searches whose best score is at most ``threshold`` (null is not)."""
    return unresolved.select("id", "message_id", "best_score",
                             F.coalesce(F.col("best_score") <= threshold, F.lit(False)).alias("not_understood"))


# ---------------------------------------------------------------- outcomes

def cohort_sessions(deduped: DataFrame) -> DataFrame:
    """Sessions left after repeat removal and sender-run collapse.

    The collapse keeps at least one row of every session it sees, so no
    ordering step is needed to find them.
    """
    return deduped.select("session_id").distinct()


def outcome_labels(cohort: DataFrame, reactions: DataFrame, buttons_in_period: DataFrame,
                   letters: DataFrame, none_of_these_intent: str | None,
                   threshold: float = LOW_CONFIDENCE_THRESHOLD) -> DataFrame:
    """Bag of (session_id, message_id, outcome) rows; a message may carry several outcomes.

    Searches and buttons are first restricted to the cohort's sessions.
    Every row then belongs to a cohort session, hence to a cohort user.
    """
    r = reactions.join(cohort, "session_id", "left_semi")
    b = buttons_in_period.join(cohort, "session_id", "left_semi")

    one_shot = one_shot_buttons(b).select("session_id", "message_id", F.lit("one_shot").alias("outcome"))
    click = clicked_searches(r).select("session_id", "message_id", F.lit("click").alias("outcome"))

    unresolved = unresolved_searches(r, b)
    flagged = unresolved.withColumn(
        "ne", F.coalesce(F.col("best_score") <= threshold, F.lit(False)))
    no_text = F.col("response_message").isNull() | (F.col("response_message") == "")
    none_intent = (F.coalesce(F.col("response_intent_id") == F.lit(none_of_these_intent), F.lit(False))
                   if none_of_these_intent is not None else F.lit(False))
    labels = F.array_compact(F.array(
        F.when(F.col("ne"), F.lit("not_understood")),
        F.when(~F.col("ne") & no_text, F.lit("abandoned")),
        F.when(~F.col("ne") & none_intent, F.lit("none_of_these")),
        F.when(~F.col("ne") & ~no_text & ~none_intent, F.lit("free_text")),
    ))
    searched = flagged.select("session_id", "message_id", F.explode(labels).alias("outcome"))

    letter = (letters.where(F.col("invalid_letter"))
              .select("session_id", "message_id", F.lit("invalid_letter").alias("outcome")))
    return one_shot.unionByName(click).unionByName(searched).unionByName(letter)


def outcome_counts_per_user(labels: DataFrame) -> DataFrame:
    """User key x seven outcomes matrix of labelled rows, zero-filled (one conditional aggregate)."""
    rows = labels.where(F.col("message_id").isNotNull()).withColumn("user_key", user_key("session_id"))
    return rows.groupBy("user_key").agg(
        *[F.count_if(F.col("outcome") == o).cast("long").alias(o) for o in OUTCOMES])


def outcome_mean_shares(matrix: DataFrame) -> DataFrame:
    """Unweighted mean over users of each user's outcome shares, rounded half-even to 3 decimals."""
    total = sum((F.col(o) for o in OUTCOMES[1:]), F.col(OUTCOMES[0]))
    users = matrix.withColumn("total", total).where(F.col("total") > 0)
    return users.agg(
        F.count("*").cast("long").alias("users"),
        *[F.coalesce(F.bround(F.avg(F.col(o) / F.col("total")), 3), F.lit(0.0)).alias(o) for o in OUTCOMES])


def understanding_kpis(shares: DataFrame, p: Period) -> DataFrame:
    """D13 and companion rates from the rounded shares."""
    def add(*names):
        return F.bround(sum((F.col(n) for n in names[1:]), F.col(names[0])), 3)
    all_shares = sum((F.col(o) for o in OUTCOMES[1:]), F.col(OUTCOMES[0]))
    return shares.select(
        p.start_col().alias("period"),
        add("none_of_these", "not_understood").alias("d13"),
        add("one_shot", "click", "free_text").alias("resolution"),
        add("abandoned", "invalid_letter").alias("problem_rate"),
        add("abandoned", "not_understood").alias("problem_rate_screen"),
        ((F.col("users") > 0) & (F.abs(all_shares - 1) <= 0.01)).alias("shares_ok"))


def message_funnel(messages: DataFrame, run: "UnderstandingRun") -> DataFrame:
    """Distinct messages read, in the cohort, without repeats and after the sender-run collapse."""
    read = messages.where(run.p.contains(F.col("session_creation_time")))
    stages = [("read", read), ("cohort", run.engaged), ("repeats", run.deduped_stored), ("runs", run.collapsed)]
    return funnel("messages", [(name, df.agg(F.count_distinct("id"))) for name, df in stages])


class UnderstandingRun:
    """All stages of one month; each is built on first use and reused by the later stages.

    The ordered message steps are written to the checkpoint folder when
    built, as each is read twice, so jobs that need only the search or button stages never pay
    for them.
    """

    def __init__(self, messages, sessions, user_vars, searches, responses, buttons,
                 testers: list[str], invalid_letter_rule: str | None, none_of_these_intent: str | None,
                 p: Period, threshold: float = LOW_CONFIDENCE_THRESHOLD):
        self.p = p
        self.threshold = threshold
        self.invalid_letter_rule = invalid_letter_rule
        self.none_of_these_intent = none_of_these_intent
        self._inputs = (messages, sessions, user_vars, testers)
        self.reactions = search_with_response(searches, responses, p)
        self.one_shot_raw = one_shot_rows(buttons, testers, p)

    @cached_property
    def _engaged_keyed(self) -> DataFrame:
        messages, sessions, user_vars, testers = self._inputs
        return engaged_user_messages(messages, sessions, user_vars, testers, self.p)

    @cached_property
    def engaged(self) -> DataFrame:
        return self._engaged_keyed.drop("second", HOUR)

    @cached_property
    def deduped(self) -> DataFrame:
        return dedupe_messages(self._engaged_keyed, self.p).drop(HOUR)

    @cached_property
    def deduped_stored(self) -> DataFrame:
        return materialize(dedupe_messages(self._engaged_keyed, self.p))

    @cached_property
    def cohort(self) -> DataFrame:
        return cohort_sessions(self.deduped_stored)

    @cached_property
    def _collapsed_ordered(self) -> DataFrame:
        return sender_run_collapse(self.deduped_stored)

    @cached_property
    def collapsed(self) -> DataFrame:
        return self._collapsed_ordered.drop(HOUR)

    @cached_property
    def letters(self) -> DataFrame:
        return next_bot_rule(materialize(self._collapsed_ordered), self.invalid_letter_rule)

    @cached_property
    def labels(self) -> DataFrame:
        return outcome_labels(self.cohort, self.reactions, self.one_shot_raw, self.letters,
                              self.none_of_these_intent, self.threshold)

    @cached_property
    def matrix(self) -> DataFrame:
        return outcome_counts_per_user(self.labels)

    @cached_property
    def shares(self) -> DataFrame:
        return outcome_mean_shares(self.matrix)

    @cached_property
    def kpis(self) -> DataFrame:
        return understanding_kpis(self.shares, self.p)
