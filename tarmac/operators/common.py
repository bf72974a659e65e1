"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_list(keys: str | Sequence[str] | None) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                 extra: Column | None = None, null_safe: bool = True) -> DataFrame:
    """Join on ``keys`` with null matching null, keeping one copy of each key column.

    Series keys may be null (a feed row with no checkpoint is its own series),
    so equality is ``<=>``. A key that cannot be null on either side (by its
    schema, or because the caller passes ``null_safe=False`` after filtering
    nulls out) is joined with plain ``=``: the two agree there, and plain keys
    let the join reuse an existing hash partitioning on them instead of
    shuffling both sides again. With no keys the join degenerates to a one-row
    lookup and is only used for single-row aggregates.
    """
    keys = list(keys)
    if not keys:
        cond = F.lit(True) if extra is None else extra
        return left.join(right, cond, how)
    r = right
    renamed = {}
    for k in keys:
        renamed[k] = f"__r_{k}"
        r = r.withColumnRenamed(k, renamed[k])
    cond = None
    for k in keys:
        plain = not null_safe or not left.schema[k].nullable or not right.schema[k].nullable
        c = (left[k] == r[renamed[k]]) if plain else left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    if extra is not None:
        cond = cond & extra
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer"):
        out = joined
        for k in keys:
            out = out.withColumn(k, F.col(renamed[k]))
        return out.drop(*renamed.values())
    if how in ("full", "outer", "full_outer"):
        out = joined
        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], F.col(renamed[k])))
        return out.drop(*renamed.values())
    return joined.drop(*renamed.values())


def distinct_except(df: DataFrame, ignore: Sequence[str] = ("received_at",)) -> DataFrame:
    """Rows equal in every column except ``ignore`` count once (the first column set wins)."""
    cols = [c for c in df.columns if c not in set(ignore)]
    return df.select(*cols).distinct()
