"""Intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from retailstar.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    The table cuts the lineage: what follows reads files that survive the
    loss of any executor, and nothing before it runs a second time.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def once_a_worker[T](spark: SparkSession, make: Callable[[], T]) -> Callable[[], T]:
    """A function for tasks that returns what ``make`` does, made once in each
    Python worker.  What it remembers then serves the worker's next tasks."""
    held = spark.sparkContext.broadcast({})

    def get() -> T:
        if "made" not in held.value:
            held.value["made"] = make()
        return held.value["made"]

    return get
