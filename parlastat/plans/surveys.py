"""Survey indicators: effectiveness (yes/no), customer effort (CES) and satisfaction (CSAT).

Survey answers are bot rules whose name contains a marker. One pass counts
distinct sessions per answer rule; the codebook (a small fixed table of the
expected answers) is then matched against those per-rule counts - a few dozen
rows - so the three scores share one scan of the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlastat.functions.keys import month_of
from parlastat.period import Period

SURVEY_MARKER = "CXF"
# Surveys whose answer rules are matched after trimming spaces (others match exactly).
TRIMMED_MATCH_SURVEYS = ["csat"]


def survey_rule_sessions(messages: DataFrame, p: Period, marker: str = SURVEY_MARKER) -> DataFrame:
    """Distinct sessions per exact rule name containing ``marker``, by session start."""
    answers = messages.where(p.contains(F.col("session_creation_time")) & F.col("rule_name").contains(marker))
    return answers.groupBy("rule_name").agg(F.count_distinct("session_id").alias("sessions"))


def survey_answer_counts(rule_sessions: DataFrame, codebook: DataFrame) -> DataFrame:
    """One row per codebook answer with its session count, 0 when absent.

    Trimmed-match surveys sum every observed rule name equal to the answer
    after trimming; the others take the identical rule name only.
    """
    exact = rule_sessions.select(F.lit(False).alias("trimmed"), F.col("rule_name").alias("match_key"), "sessions")
    trimmed = (rule_sessions.groupBy(F.trim("rule_name").alias("match_key"))
               .agg(F.sum("sessions").alias("sessions"))
               .select(F.lit(True).alias("trimmed"), "match_key", "sessions"))
    counts = exact.unionByName(trimmed)
    book = codebook.select(
        "survey", F.col("flow").cast("int").alias("flow"), "answer", "rule_name", "polarity",
        F.col("weight").cast("int").alias("weight"),
        F.col("survey").isin(TRIMMED_MATCH_SURVEYS).alias("trimmed"))
    expected = F.when(book["trimmed"], F.trim(book["rule_name"])).otherwise(book["rule_name"])
    joined = book.join(counts, (book["trimmed"] == counts["trimmed"]) & (expected == counts["match_key"]), "left")
    return joined.select("survey", "flow", "answer", "rule_name", "polarity", "weight",
                         F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def effectiveness(answers: DataFrame, p: Period) -> DataFrame:
    """yes / (yes + no) and its complement; both 0 with no answers."""
    eff = answers.where(F.col("survey") == "effectiveness")
    row = eff.agg(F.coalesce(F.sum(F.when(F.col("answer") == "yes", F.col("sessions"))), F.lit(0)).cast("long").alias("yes"),
                  F.coalesce(F.sum(F.when(F.col("answer") == "no", F.col("sessions"))), F.lit(0)).cast("long").alias("no"))
    total = F.col("yes") + F.col("no")
    return row.select(p.start_col().alias("period"), "yes", "no",
                      _ratio(F.col("yes"), total).alias("rate"), _ratio(F.col("no"), total).alias("negative_rate"))


def ces_band(score):
    return F.when(score <= 2, 1).when(score <= 3, 2).when(score <= 4, 3).otherwise(4)


def csat_band(score):
    return F.when(score >= 0.8, 1).when(score >= 0.6, 2).when(score >= 0.4, 3).otherwise(4)


def effort_score(answers: DataFrame, p: Period) -> DataFrame:
    """Weighted mean of effort answers (1 very easy .. 5 very hard), 0 with none, and its band."""
    ces = answers.where(F.col("survey") == "ces")
    row = ces.agg(F.coalesce(F.sum("sessions"), F.lit(0)).cast("long").alias("responses"),
                  F.coalesce(F.sum(F.col("weight") * F.col("sessions")), F.lit(0)).cast("long").alias("weighted"))
    score = _ratio(F.col("weighted"), F.col("responses"))
    return row.select(p.start_col().alias("period"), "responses", "weighted", score.alias("ces"),
                      ces_band(score).cast("int").alias("band"))


def satisfaction_rate(answers: DataFrame, p: Period) -> DataFrame:
    """(satisfied + very satisfied) / all answers, 0 with none, and its band."""
    csat = answers.where(F.col("survey") == "csat")
    row = csat.agg(
        F.coalesce(F.sum(F.when(F.col("polarity") == "positive", F.col("sessions"))), F.lit(0)).cast("long").alias("positive"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("long").alias("responses"))
    score = _ratio(F.col("positive"), F.col("responses"))
    return row.select(p.start_col().alias("period"), "positive", "responses", score.alias("csat"),
                      csat_band(score).cast("int").alias("band"))


def survey_subtotals(answers: DataFrame, surveys: tuple[str, ...] = ("effectiveness", "csat")) -> DataFrame:
    """Sessions per (survey, flow, polarity) with flow subtotals, polarity totals and grand totals."""
    scoped = answers.where(F.col("survey").isin(list(surveys)))
    cubed = (scoped.cube("survey", "flow", "polarity")
             .agg(F.sum("sessions").alias("sessions"), F.grouping("survey").alias("g_survey")))
    return (cubed.where(F.col("g_survey") == 0)
            .select("survey", "flow", "polarity", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions")))


def survey_scores(answers: DataFrame, p: Period) -> DataFrame:
    """The three survey scores from one set of answer counts, one row per survey."""
    e = effectiveness(answers, p).select(F.lit("effectiveness").alias("survey"),
                                         (F.col("yes") + F.col("no")).alias("responses"), F.col("rate").alias("score"))
    c = effort_score(answers, p).select(F.lit("ces").alias("survey"), "responses", F.col("ces").alias("score"))
    s = satisfaction_rate(answers, p).select(F.lit("csat").alias("survey"), "responses", F.col("csat").alias("score"))
    return e.unionByName(c).unionByName(s)


def blended_rate(channels: DataFrame) -> DataFrame:
    """Response-weighted mean of channel rates (columns channel, responses, rate).

    A rate above 1 is read as a percentage. Adds each channel's weight and
    contribution and a 'blended' row; all null when there are no responses.
    """
    rates = channels.select("channel", F.col("responses").cast("long").alias("responses"),
                            F.when(F.col("rate") > 1, F.col("rate") / 100).otherwise(F.col("rate")).alias("rate"))
    total = rates.select(F.sum("responses")).scalar()
    weighted = rates.select(
        "channel", "responses", "rate",
        F.when(total > 0, F.col("responses") / total).alias("weight"),
    ).withColumn("contribution", F.col("weight") * F.col("rate"))
    blended = weighted.agg(
        F.lit("blended").alias("channel"),
        F.coalesce(F.sum("responses"), F.lit(0)).cast("long").alias("responses"),
        F.sum("contribution").alias("rate"),
        F.when(F.sum("responses") > 0, F.lit(1.0)).alias("weight"),
        F.sum("contribution").alias("contribution"),
    )
    return weighted.select("channel", "responses", "rate", "weight", "contribution").unionByName(blended)


# Verbal ratings of bands 1 to 4.
RATINGS = {
    "ces": ["Excelente - Muy fácil de usar", "Bueno - Experiencia satisfactoria", "Regular - Requiere mejoras",
            "Crítico - Experiencia muy difícil"],
    "csat": ["Excelente - Alta satisfacción", "Bueno - Satisfacción adecuada", "Regular - Requiere mejoras",
             "Crítico - Baja satisfacción"],
}


def answers_by_month(messages: DataFrame, codebook: DataFrame, marker: str = SURVEY_MARKER) -> DataFrame:
    """Sessions per calendar month and survey answer, for all months in one pass; only answers that occur."""
    seen = (messages.where(F.col("rule_name").contains(marker) & F.col("session_creation_time").isNotNull())
            .groupBy(month_of("session_creation_time").alias("period"), "rule_name")
            .agg(F.count_distinct("session_id").alias("sessions")))
    trims = F.col("survey").isin(TRIMMED_MATCH_SURVEYS)
    book = codebook.select("survey", "answer", "polarity", "weight", trims.alias("trims"),
                           F.when(trims, F.trim("rule_name")).otherwise(F.col("rule_name")).alias("expected"))
    # A rule can answer a survey that compares whole names and one that ignores edge spaces.
    names = F.array(F.struct(F.lit(False).alias("trims"), F.col("rule_name").alias("expected")),
                    F.struct(F.lit(True).alias("trims"), F.trim("rule_name").alias("expected")))
    return (seen.select("period", "sessions", F.inline(names)).join(book, ["trims", "expected"])
            .select("period", "survey", "answer", "polarity", "weight", "sessions"))


def score_bands(monthly: DataFrame) -> DataFrame:
    """Score, band and verbal rating of the effort and satisfaction surveys in every month with answers."""
    sums = monthly.where(F.col("survey").isin(list(RATINGS))).groupBy("period", "survey").agg(
        F.sum("sessions").alias("responses"), F.sum(F.col("weight") * F.col("sessions")).alias("weighted"),
        F.coalesce(F.sum(F.when(F.col("polarity") == "positive", F.col("sessions"))), F.lit(0)).alias("positive"))
    is_ces = F.col("survey") == "ces"
    scores = sums.where(F.col("responses") > 0).withColumn(
        "score", F.when(is_ces, F.col("weighted")).otherwise(F.col("positive")) / F.col("responses"))
    band = F.when(is_ces, ces_band(F.col("score"))).otherwise(csat_band(F.col("score"))).cast("int")
    words = {survey: F.array(*[F.lit(rating) for rating in ratings]) for survey, ratings in RATINGS.items()}
    rating = F.element_at(F.when(is_ces, words["ces"]).otherwise(words["csat"]), F.col("band"))
    return scores.withColumn("band", band).select("period", "survey", "score", "band", rating.alias("rating"))


def channel_effectiveness(channel_rates: DataFrame, monthly: DataFrame) -> DataFrame:
    """Response-weighted effectiveness of the bot and the other channels, for every period with channel rates.

    A rate above 1 is read as a percentage. Row 'all' sums up a period; without any response its rate and
    all weights and contributions are null.
    """
    others = channel_rates.where(F.col("responses").isNotNull() & F.col("rate").isNotNull()).select(
        "period", "channel", "responses", F.when(F.col("rate") > 1, F.col("rate") / 100).otherwise(F.col("rate")).alias("rate"))
    votes = monthly.where((F.col("survey") == "effectiveness") & F.col("answer").isin("yes", "no")).groupBy("period").agg(
        F.sum("sessions").alias("votes"), F.sum(F.when(F.col("answer") == "yes", F.col("sessions"))).alias("yes"))
    bot = others.select("period").distinct().join(votes, "period", "left").select(
        "period", F.lit("bot").alias("channel"), F.coalesce("votes", F.lit(0)).alias("responses"),
        _ratio(F.coalesce("yes", F.lit(0)), F.col("votes")).alias("rate"))
    total = F.sum("responses").over(Window.partitionBy("period"))
    channels = (others.unionByName(bot).withColumn("weight", F.try_divide(F.col("responses"), total))
                .withColumn("contribution", F.col("weight") * F.col("rate")))
    overall = channels.groupBy("period").agg(
        F.lit("all").alias("channel"), F.sum("responses").alias("responses"), F.sum("contribution").alias("rate"),
        F.when(F.sum("responses") > 0, 1.0).alias("weight"), F.sum("contribution").alias("contribution"))
    return channels.unionByName(overall)
