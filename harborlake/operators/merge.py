"""Keyed upsert of a source into a target by one full outer join.

Matches overwrite the value columns and take the stamp; source keys with no
stored row are inserted with the stamp; every other stored row is kept exactly.
Nothing is deleted, and applying the same source twice equals applying it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborlake.functions import timestamp_literal


def _match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    conds = [left[k].eqNullSafe(right[f"_src_{k}"]) if null_safe else left[k] == right[f"_src_{k}"]
             for k in keys]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], values: Sequence[str],
           now: str, stamp: str = "last_updated_ts", null_safe: bool = True,
           changed: str | None = None) -> DataFrame:
    """The whole target after upserting ``source`` on ``keys``.

    ``source`` must hold each key once.  A key stored more than once stays
    that many times, each copy updated.  With ``changed`` set, a boolean
    column of that name marks the updated and inserted rows.
    """
    src = source.select(*[F.col(k).alias(f"_src_{k}") for k in keys],
                        *[F.col(v).alias(f"_src_{v}") for v in values],
                        F.lit(True).alias("_hit"))
    joined = target.withColumn("_stored", F.lit(True)).join(src, _match(target, src, keys, null_safe), "full_outer")
    hit, stored = F.col("_hit").isNotNull(), F.col("_stored").isNotNull()
    out = {k: F.when(stored, F.col(k)).otherwise(F.col(f"_src_{k}")) for k in keys}
    out |= {v: F.when(hit, F.col(f"_src_{v}")).otherwise(F.col(v)) for v in values}
    out[stamp] = F.when(hit, timestamp_literal(now)).otherwise(F.col(stamp))
    marks = [hit.alias(changed)] if changed else []
    return joined.select(*[out[c].alias(c) for c in target.columns], *marks)
