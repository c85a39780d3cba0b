"""Current versions of dimension rows.

The customer and product feeds re-send an id with a later ``created_at``
when its attributes change, and sometimes repeat a row exactly.  The
current version of an id is its row with the latest ``created_at``; among
rows tied on that, the greatest row in column order, so the choice is
deterministic.  It is one aggregate per id, combined map-side, so an id
with many versions never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, version: str = "created_at") -> DataFrame:
    """One row per ``key``: its latest version by ``version``.

    Rows with a NULL key are kept out.  Ties on ``version`` are broken by
    the remaining columns in order, NULL lowest.
    """
    others = [c for c in df.columns if c not in (key, version)]
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("__latest")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(latest)
        .select(*[F.col(key) if c == key else F.col(f"__latest.{c}").alias(c) for c in df.columns])
    )
