"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
              null_safe: Sequence[str] = ()) -> DataFrame:
    """Equi-join on ``on``; columns in ``null_safe`` match NULL to NULL.

    Null-safe keys are a series dimension that may be NULL (a NULL country is its
    own series).  The result keeps one copy of each key column, from the left.
    """
    on = list(on)
    if not null_safe:
        return left.join(right, on, how)
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        e = left[c].eqNullSafe(r[f"_r_{c}"]) if c in null_safe else (left[c] == r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    out = left.join(r, cond, how)
    return out.drop(*[f"_r_{c}" for c in on])
