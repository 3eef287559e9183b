"""Loading the chatbot tables and the business-rule lists.

``Tables`` reads each log table lazily from a folder of Parquet files, one file
or directory per table. The list table (``bot_lists``) holds the small
business-rule lists - testers, exclusion patterns, stop words and so on.
Those lists are configuration kept by hand: they are read to the driver once, whole,
and become literals, so Catalyst can fold them into
``IN`` sets, ``LIKE`` and regular expressions and push them into scans.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "bot_sessions", "bot_messages", "delivery_events", "user_vars",
    "intent_searches", "search_responses", "search_buttons", "rule_catalog",
    "survey_codebook", "topic_taxonomy", "bot_lists", "status_pages",
)


class Tables:
    """Lazy access to the log tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        try:
            return self.spark.read.parquet(os.path.join(self.base_dir, f"{name}.parquet"))
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.read.parquet(os.path.join(self.base_dir, name))

    @cached_property
    def sessions(self) -> DataFrame:
        return self.read("bot_sessions")

    @cached_property
    def messages(self) -> DataFrame:
        return self.read("bot_messages")

    @cached_property
    def delivery_events(self) -> DataFrame:
        return self.read("delivery_events")

    @cached_property
    def user_vars(self) -> DataFrame:
        return self.read("user_vars")

    @cached_property
    def searches(self) -> DataFrame:
        return self.read("intent_searches")

    @cached_property
    def responses(self) -> DataFrame:
        return self.read("search_responses")

    @cached_property
    def buttons(self) -> DataFrame:
        return self.read("search_buttons")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.read("rule_catalog")

    @cached_property
    def codebook(self) -> DataFrame:
        return self.read("survey_codebook")

    @cached_property
    def taxonomy(self) -> DataFrame:
        return self.read("topic_taxonomy")

    @cached_property
    def lists(self) -> DataFrame:
        return self.read("bot_lists")

    @cached_property
    def status_pages(self) -> DataFrame:
        return self.read("status_pages")

    def rules(self) -> "RuleLists":
        return RuleLists.from_table(self.lists)


class RuleLists:
    """The business-rule lists, read once per job."""

    NAMES = (
        "tester", "content_exclude_pattern", "content_exclude_name", "content_preserve",
        "content_rank_exclude", "catalog_exclude_path_prefix", "stopword", "junk_prefix",
        "fallback_topic", "topic_rank_exclude", "none_of_these_intent", "invalid_letter_rule",
        "channel_id_like", "channel_name_like",
    )

    def __init__(self, items: dict[str, list], manual_names: list[tuple[str, str]]):
        self.items = items
        self.manual_names = manual_names

    @staticmethod
    def from_table(lists: DataFrame) -> "RuleLists":
        rows = (lists.select("list_name", "position", "item", "label")
                .dropDuplicates(["list_name", "position"])
                .collect())
        rows.sort(key=lambda r: (r["list_name"], r["position"], r["item"]))
        items: dict[str, list] = {}
        manual: list[tuple[str, str]] = []
        for r in rows:
            items.setdefault(r["list_name"], []).append(r["item"])
            if r["list_name"] == "manual_name":
                manual.append((r["item"], r["label"]))
        return RuleLists(items, manual)

    def get(self, name: str) -> list[str]:
        return list(self.items.get(name, []))

    def one(self, name: str) -> str | None:
        values = self.items.get(name, [])
        return values[0] if values else None
