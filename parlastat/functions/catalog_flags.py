"""Parsing of catalogue export columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

# Spellings of "active" found in catalogue exports, compared after trim and lower-case.
TRUE_WORDS = ["true", "1", "yes", "si", "verdadero", "activo", "activa"]


def parse_active_flag(c: Column | str, data_type=StringType()) -> Column:
    """Active flag from text, number or boolean; null and anything unknown is false."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, BooleanType):
        return F.coalesce(col, F.lit(False))
    if isinstance(data_type, NumericType):
        return F.coalesce(col != 0, F.lit(False))
    return F.coalesce(F.lower(F.trim(col)).isin(TRUE_WORDS), F.lit(False))


def content_kind(bot_says: Column | str) -> Column:
    """'action' when the reply is null or at most one character once trimmed, else 'wording'."""
    col = F.col(bot_says) if isinstance(bot_says, str) else bot_says
    return F.when(col.isNull() | (F.length(F.trim(col)) <= 1), F.lit("action")).otherwise(F.lit("wording"))
