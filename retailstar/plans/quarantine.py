"""Rows that the declared constraints reject, apart from the rest, and the
load that keeps them out of the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.operators.checks import DECIMAL_LIMITS, PRIMARY_KEYS, REQUIRED_COLUMNS, TEXT_LIMITS
from retailstar.operators.facts import build_sales_fact
from retailstar.plans.warehouse import DIMENSION_TABLES
from retailstar.session import scratch_path
from retailstar.sources.sinks import replace_table

# Days on which the warehouse accepts sales.
FIRST_DAY, LAST_DAY = "2023-01-01", "2024-12-31"
# Amounts from which a price or line total no longer fits its declared type.
PRICE_LIMIT, TOTAL_LIMIT = 10**8, 10**10

# Of accepted lines with one transaction id, the greatest by these stays.
_PRECEDENCE = (
    "created_at", "date", "customer_id", "product_id", "store_id", "quantity",
    "unit_price", "total_amount", "discount_amount", "promotion_id",
)


def judged_sales(
    sales: DataFrame, customers: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Every sales row with ``reasons``: the comma-separated codes of what
    keeps it out of the fact, empty for an accepted row.

    A row is out for a NULL key, a key in no row of its dimension, a date
    outside the accepted days or an amount too large for its column.  Of the
    remaining rows that share a transaction id the latest version is
    accepted and the others are ``repeated_id``.
    """
    out, nulls, orphans = sales, [], []
    for kind, dimension in (("customer", customers), ("product", products), ("store", stores)):
        key, orphan = f"{kind}_id", f"__orphan_{kind}"
        # Each key is looked up once, not for every sale.  The unknown ones are
        # few as a rule, so the sales needn't be sorted by key to find theirs.
        used = sales.select(key).where(F.col(key).isNotNull()).distinct()
        keys = used.join(dimension.select(key), key, "left_anti")
        # Written first: Spark then knows their size, and only a join with a
        # plain table can split the sales of one busy key over several tasks.
        path = scratch_path(sales.sparkSession, f"unknown-{kind}")
        keys.write.parquet(path)
        keys = sales.sparkSession.read.schema(keys.schema).parquet(path).withColumn(orphan, F.lit(True))
        out = out.join(keys, key, "left")
        nulls.append(F.when(F.col(key).isNull(), f"null_{kind}"))
        orphans.append(F.when(F.col(orphan), f"orphan_{kind}"))
    total = F.col("quantity") * F.col("unit_price")
    codes: list[Column] = [
        *nulls,
        *orphans,
        F.when(~F.col("date").between(FIRST_DAY, LAST_DAY), "bad_date"),
        F.when((F.abs("unit_price") >= PRICE_LIMIT) | (F.abs(total) >= TOTAL_LIMIT), "too_large"),
    ]
    coded = out.withColumn("reasons", F.concat_ws(",", *codes))
    versions = Window.partitionBy("transaction_id", F.col("reasons") == "").orderBy(
        *[F.desc_nulls_last(c) for c in _PRECEDENCE]
    )
    coded = coded.withColumn("__nth", F.row_number().over(versions))
    repeated = (F.col("reasons") == "") & (F.col("__nth") > 1)
    return coded.withColumn("reasons", F.when(repeated, "repeated_id").otherwise(F.col("reasons"))).select(
        *sales.columns, "reasons"
    )


def quarantined_sales(
    sales: DataFrame, customers: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """The rows set aside, with their reasons."""
    return judged_sales(sales, customers, stores, products).where("reasons <> ''")


def accepted_sales(
    sales: DataFrame, customers: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """The rows ready for a strict load, one for each transaction id."""
    return judged_sales(sales, customers, stores, products).where("reasons = ''").drop("reasons")


def judged_dimension(df: DataFrame, feed: str) -> DataFrame:
    """Every row of a dimension feed with ``reasons``: the codes of the NULL,
    too long and too large values that keep it out, ``superseded`` if a later
    version of its id is loaded, and empty for a row to load."""
    codes = [F.when(F.col(c).isNull(), f"null_{c}") for c in REQUIRED_COLUMNS[feed]]
    codes += [F.when(F.length(c) > most, f"long_{c}") for c, most in TEXT_LIMITS[feed]]
    codes += [F.when(F.abs(c) >= 10 ** (digits - 2), f"large_{c}") for c, digits in DECIMAL_LIMITS.get(feed, ())]
    coded = df.withColumn("reasons", F.concat_ws(",", *codes))
    versions = Window.partitionBy(PRIMARY_KEYS[feed], F.col("reasons") == "").orderBy(F.desc("created_at"))
    older = (F.col("reasons") == "") & (F.row_number().over(versions) > 1)
    return coded.withColumn("reasons", F.when(older, "superseded").otherwise(F.col("reasons")))


def load_star_quarantine(spark: SparkSession, feeds: Mapping[str, DataFrame], database: str) -> DataFrame:
    """Replace the four warehouse tables with the rows that keep the declared
    constraints, one for each id.

    The other rows go to tables named ``<table>_set_aside``, with their
    reasons.  Sales are judged by the dimensions as loaded.  Every table is
    replaced as a whole, so a rerun leaves the same tables.  Returns
    (table_name, n_input, n_loaded, n_superseded, n_rejected).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def written(judged: DataFrame, table: str) -> DataFrame:
        # Judged once and kept: of equal versions any may be the one loaded.
        path = scratch_path(spark, f"judged-{table}")
        judged.write.parquet(path)
        return spark.read.schema(judged.schema).parquet(path)

    judged = {table: written(judged_dimension(feeds[feed], feed), table) for table, feed in DIMENSION_TABLES}
    loaded = {table: df.where("reasons = ''").drop("reasons") for table, df in judged.items()}
    dimensions = (loaded["dim_customer"], loaded["dim_store"], loaded["dim_product"])
    judged["sales_fact"] = written(judged_sales(feeds["sales_transactions"], *dimensions), "sales_fact")
    accepted = judged["sales_fact"].where("reasons = ''")
    loaded["sales_fact"] = build_sales_fact(accepted, loaded["dim_product"])

    counts = []
    older = F.col("reasons").isin("superseded", "repeated_id")
    for table, df in judged.items():
        replace_table(loaded[table], f"`{database}`.`{table}`")
        replace_table(df.where("reasons <> ''"), f"`{database}`.`{table}_set_aside`")
        n = df.agg(F.count(F.lit(1)), F.count_if(F.col("reasons") == ""), F.count_if(older)).first()
        counts.append((table, *n, n[0] - n[1] - n[2]))
    return spark.createDataFrame(
        counts, "table_name string, n_input bigint, n_loaded bigint, n_superseded bigint, n_rejected bigint"
    )
