"""Where users go from each content of the bot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlastat.operators.sequence import with_next
from parlastat.session import materialize


def content_next_steps(messages: DataFrame) -> DataFrame:
    """Per content and the one that directly follows it in a session: sessions, and their share of the content's sessions.

    ``next_content`` is null for the end of a conversation. Messages without a rule don't count, copies count once, and
    a content that is triggered several times in a row is one step.
    """
    triggered = materialize(messages.where(F.col("rule_name").isNotNull()).dropDuplicates(["id"])
                            .select("session_id", "id", "creation_time", F.col("rule_name").alias("content")))
    following = with_next(triggered, ["content"]).select("session_id", "content", F.col("next_row.content").alias("next_content"))
    steps = following.where(F.col("next_content").isNull() | (F.col("next_content") != F.col("content"))).distinct()
    pairs = steps.groupBy("content", "next_content").agg(F.count("*").alias("sessions"))
    totals = triggered.select("session_id", "content").distinct().groupBy("content").agg(F.count("*").alias("all_sessions"))
    return pairs.join(totals, "content").select(
        "content", "next_content", "sessions", (F.col("sessions") / F.col("all_sessions")).alias("share"))
