"""Reproducible synthetic sales of any size from the current dimensions.

Every random choice is a hash of (seed, field, transaction id), so the
rows depend only on the seed and the tables, never on partitioning or
cluster size.  Dimension ids are numbered 0..k-1 with one distributed range
numbering and each draw picks an index by equality join, so no id list is
collected or broadcast unchecked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.ranking import with_position

SALES_START = "2023-01-01"
SALES_DAYS = 731  # 2023-01-01 through 2024-12-31


def _draw(seed: int, field: str, bound: Column | int) -> Column:
    """A uniform integer in [0, bound) from the hash of (seed, field, id)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), F.col("transaction_id"))
    b = bound if isinstance(bound, Column) else F.lit(bound)
    return F.pmod(h, b.cast("bigint"))


def _indexed_ids(dims: list[tuple[DataFrame, str]]) -> list[tuple[DataFrame, int]]:
    """Number the distinct non-NULL ids of each (table, key) 0..k-1.

    All tables are numbered in one distributed sort on (table index, id);
    each table's numbers start after the previous tables' ids.  Returns,
    per table, the (index, id) frame and k.
    """
    tagged = None
    for i, (df, key) in enumerate(dims):
        ids = df.where(F.col(key).isNotNull()).select(
            F.lit(i).alias("__dim"), F.col(key).cast("bigint").alias("__id")
        )
        tagged = ids if tagged is None else tagged.unionByName(ids)
    numbered = with_position(tagged.distinct(), [F.asc("__dim"), F.asc("__id")], "__pos")
    bounds = {
        r["__dim"]: (r["first"], r["k"])
        for r in numbered.groupBy("__dim")
        .agg(F.min("__pos").alias("first"), F.count(F.lit(1)).alias("k"))
        .collect()
    }
    out = []
    for i, (_, key) in enumerate(dims):
        first, k = bounds.get(i, (1, 0))
        frame = numbered.where(F.col("__dim") == i).select(
            (F.col("__pos") - first).alias(f"{key}_idx"), F.col("__id").alias(key)
        )
        out.append((frame, int(k)))
    return out


def synthesize_sales(
    spark: SparkSession,
    customers: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    n: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """``n`` sales lines with transaction ids 1..n.

    Customer, store and product ids are drawn uniformly from the distinct
    ids of their tables and the date uniformly from 2023-01-01..2024-12-31;
    quantity is 1..5 in November and December and 1..3 otherwise.  The price
    is the product's latest listed price.
    """
    (cust, n_cust), (store, n_store), (prod, n_prod) = _indexed_ids(
        [(customers, "customer_id"), (stores, "store_id"), (products, "product_id")]
    )
    if min(n_cust, n_store, n_prod) == 0:
        raise ValueError("every dimension needs at least one id")
    price = products.where(F.col("unit_price").isNotNull()).groupBy("product_id").agg(
        F.max_by("unit_price", F.struct("created_at", "unit_price")).alias("unit_price")
    )
    lines = spark.range(1, n + 1).select(F.col("id").alias("transaction_id"))
    sale_date = F.date_add(F.to_date(F.lit(SALES_START)), _draw(seed, "date", SALES_DAYS).cast("int"))
    lines = lines.select(
        "transaction_id",
        _draw(seed, "customer", n_cust).alias("customer_id_idx"),
        _draw(seed, "store", n_store).alias("store_id_idx"),
        _draw(seed, "product", n_prod).alias("product_id_idx"),
        sale_date.alias("date"),
    )
    peak = F.month("date").isin(11, 12)
    quantity = (_draw(seed, "quantity", F.when(peak, 5).otherwise(3)) + 1).cast("int")
    out = (
        lines.join(cust, "customer_id_idx")
        .join(store, "store_id_idx")
        .join(prod, "product_id_idx")
        .join(price, "product_id")
        .withColumn("quantity", quantity)
    )
    return out.select(
        "transaction_id", "customer_id", "product_id", "store_id", "date", "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)").alias("total_amount"),
    )
