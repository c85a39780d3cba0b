"""The sales fact kept month by month, refreshed without a full reload.

Each month lies in one or more folders that are written once and never
changed.  A list of months and their folders makes them a table.  A refresh
writes new rows to a fresh folder, copies months that lose rows without these,
and then writes a new list, as one file.  Readers take the latest list, so a
refresh counts in full or not at all, and what a killed one left behind is
never read.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions.dates import month_start
from retailstar.functions.money import line_total
from retailstar.operators.versions import latest_versions
from retailstar.session import hadoop_path, latest_complete, scratch_path
from retailstar.sources.sinks import copy_fact_layout, write_fact_layout

COLUMNS = (
    "transaction_id", "customer_id", "product_id", "store_id", "sale_date", "quantity",
    "unit_price", "total_amount", "profit", "created_at",
)
_SCHEMA = (
    "transaction_id bigint, customer_id bigint, product_id bigint, store_id bigint, sale_date date, quantity int,"
    " unit_price decimal(12,2), total_amount decimal(12,2), profit decimal(12,2), created_at timestamp_ntz"
)
# Of the rows of one transaction the greatest by these counts, NULL lowest.
_PRECEDENCE = (
    "created_at", "sale_date", "customer_id", "product_id", "store_id", "quantity", "unit_price",
)

# Folders of one month, at most; then a refresh copies them into one.
MONTH_FOLDERS = 8
# The folder name that stands for the month of rows without a date.
_UNDATED = "__HIVE_DEFAULT_PARTITION__"


def _months(spark: SparkSession, path: str) -> tuple[int, dict[str, list[str]]]:
    """The highest number of a list, complete or not, and each month's folders
    by the latest complete one."""
    newest, latest = latest_complete(spark, f"{path}/lists")
    rows = spark.read.schema("month string, folder string").json(latest).collect() if latest else []
    months = defaultdict(list)
    for r in rows:
        months[r.month].append(r.folder)
    return newest, dict(months)


def _read(spark: SparkSession, path: str, months: dict[str, list[str]]) -> DataFrame:
    if not months:
        return spark.createDataFrame([], _SCHEMA)
    folders = [f"{path}/{folder}/sale_month={month}" for month, of in sorted(months.items()) for folder in of]
    return spark.read.schema(_SCHEMA).parquet(*folders)


def _written(spark: SparkSession, folder: str) -> set[str]:
    """The months that have rows in a folder."""
    files, where = hadoop_path(spark, folder)
    return {s.getPath().getName().removeprefix("sale_month=") for s in files.listStatus(where) if s.isDirectory()}


def _saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` from files, whose size tells Spark whether to broadcast it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The sales fact at ``path`` as of the last complete refresh."""
    return _read(spark, path, _months(spark, path)[1])


def merge_sales(sales: DataFrame, products: DataFrame, path: str) -> list[str]:
    """Merge a batch of raw sales lines into the fact at ``path``.

    The fact holds one row for each transaction id, its latest version.  New
    ids are added and corrections replace the whole row, in whatever month it
    was; re-sent and older lines change nothing, so merging a batch again is
    harmless.  Profit is by the product's latest cost and NULL without one.

    Stored months are searched by ids alone.  Months without a change keep
    their files, and so do those that only gain rows.  Returns the months
    written.  One refresh at a time may run for a ``path``.
    """
    spark, key = sales.sparkSession, "transaction_id"
    costs = latest_versions(products.select("product_id", "created_at", "unit_cost"), "product_id")
    raw = sales.where("transaction_id IS NOT NULL").withColumnRenamed("date", "sale_date")
    number, months = _months(spark, path)
    stored = _read(spark, path, months)

    # The stored versions of ids that arrived again, few as a rule.
    again = stored.select(key)
    if months:
        again = again.join(_saved(raw.select(key), "fact-arrived"), key, "left_semi")
    again = _saved(again, "fact-again")
    known = _saved(stored.select(key, F.struct(*_PRECEDENCE).alias("old")).join(again, key, "left_semi"), "fact-known")

    def later(rows: DataFrame) -> DataFrame:
        """The latest of ``rows`` for each id, if later than the stored one."""
        latest = rows.groupBy(key).agg(F.max(F.struct(*_PRECEDENCE)).alias("v")).select(key, "v.*")
        return latest.join(known, key, "left").where(F.col("old").isNull() | (F.struct(*_PRECEDENCE) > F.col("old")))

    old_month = F.coalesce(month_start("old.sale_date").cast("string"), F.lit(_UNDATED)).alias("month")
    replaced = _saved(later(raw.join(known.select(key), key, "left_semi")).select(key, old_month), "fact-replaced")

    news = later(raw).withColumn("total_amount", line_total()).join(costs.select("product_id", "unit_cost"), "product_id", "left")
    profit = (F.col("total_amount") - F.col("quantity") * F.col("unit_cost")).cast("decimal(12,2)")
    fresh, kept = f"months/{uuid.uuid4().hex}", f"months/{uuid.uuid4().hex}"
    write_fact_layout(news.withColumn("profit", profit).select(*COLUMNS), f"{path}/{fresh}")
    gained = _written(spark, f"{path}/{fresh}")
    if not gained:
        return []

    copied = {r.month for r in replaced.select("month").distinct().collect()}
    copied |= {m for m in gained if len(months.get(m, ())) >= MONTH_FOLDERS}
    listed = [(m, f) for m, folders in months.items() if m not in copied for f in folders]
    if copied:
        before = _read(spark, path, {m: months[m] for m in copied})
        copy_fact_layout(before.join(replaced.select(key), key, "left_anti").select(*COLUMNS), f"{path}/{kept}")
        copied = _written(spark, f"{path}/{kept}")
        listed += [(m, kept) for m in copied]
    listed += [(m, fresh) for m in gained]
    entries = spark.createDataFrame(sorted(listed), "month string, folder string")
    entries.coalesce(1).write.json(f"{path}/lists/{number + 1:012d}")
    return sorted(gained | copied)
