"""Keep-first deduplication.

``keep_first`` keeps one row per key: the smallest under an explicit total
order. It is written as ``groupBy(keys).agg(min(struct(order..., row)))``
rather than a ``row_number`` window, so Spark combines rows map-side before
the shuffle: a key holding a large share of the rows is reduced in every map
task instead of landing whole in one reducer. Keys compare null-equal, as
grouping does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc(c: Column | str, nulls_last: bool = True) -> list[Column]:
    """Ascending order terms; nulls go last unless ``nulls_last`` is false."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col] if nulls_last else [col]


def desc_num(c: Column | str, nulls_last: bool = True) -> list[Column]:
    """Descending order terms for a numeric column; nulls go last (lowest)."""
    col = F.col(c) if isinstance(c, str) else c
    return ([col.isNull()] if nulls_last else []) + [-col]


def desc_ts(c: Column | str, nulls_last: bool = True) -> list[Column]:
    """Descending order terms for a timestamp_ntz column (as a negated interval); nulls last."""
    col = F.col(c) if isinstance(c, str) else c
    return ([col.isNull()] if nulls_last else []) + [F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - col]


def keep_first(df: DataFrame, keys: list[str], order: list[Column], columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (ascending struct order)."""
    columns = columns if columns is not None else [c for c in df.columns if c not in keys]
    payload = [c for c in columns if c not in keys]
    packed = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(c) for c in payload]).alias("row"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"best.row.{c}").alias(c) for c in payload])
