"""Profit of sales from product cost, aggregated before the product join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.money import line_cents, money_from_cents, price_cents, rounded_ratio


def profit_by_product(
    sales: DataFrame, products: DataFrame, *keys, extra_product_columns=()
) -> DataFrame:
    """Revenue and profit per product row and the given sales keys.

    Profit is linear in the lines, so a group's profit is its revenue minus
    its units times the product's cost: sales are summed per product id
    first and the cost applied once per group.  ``known_cents`` is the
    revenue of the groups whose cost is known; ``matched`` is NULL for
    sales whose product id is NULL or unknown.
    """
    agg = sales.groupBy("product_id", *keys).agg(
        F.sum(line_cents()).alias("cents"), F.sum(F.col("quantity").cast("bigint")).alias("units")
    )
    wanted = ["product_id", "unit_cost", *[c for c in extra_product_columns if c != "unit_cost"]]
    costs = products.select(*wanted, F.lit(True).alias("matched"))
    joined = agg.join(costs, "product_id", "left")
    profit = F.col("cents") - F.col("units") * price_cents("unit_cost")
    return joined.withColumns(
        {
            "profit_cents": F.when(F.col("unit_cost").isNotNull(), profit),
            "known_cents": F.when(F.col("unit_cost").isNotNull(), F.col("cents")),
        }
    )


def margin_columns():
    return [
        money_from_cents("cents").alias("revenue"),
        money_from_cents("profit_cents").alias("profit"),
        rounded_ratio("profit_cents", "known_cents", 10000).alias("margin_pct"),
    ]


def margin_sums():
    return [
        F.sum("cents").alias("cents"),
        F.sum("profit_cents").alias("profit_cents"),
        F.sum("known_cents").alias("known_cents"),
    ]


# Store attributes a margin can be grouped by; any other ``by`` is a product
# attribute or ``sale_month``.
STORE_ATTRIBUTES = ("region", "store_name", "city", "manager_name")


def profit_margin(
    sales: DataFrame, products: DataFrame, by: str, stores: DataFrame | None = None
) -> DataFrame:
    """Revenue, profit and margin per value of ``by``.

    ``by`` is ``sale_month`` (every sale counts, unknown products with NULL
    profit), a product attribute (sales of unknown products left out) or,
    with ``stores``, a store attribute (sales with NULL or unknown stores
    dropped, a repeated store id counted per row).  Values group exactly as
    stored and NULL is its own group.
    """
    from retailstar.functions.dates import month_start

    if by == "sale_month":
        per = profit_by_product(sales, products, month_start("date").alias("sale_month"))
    elif by in STORE_ATTRIBUTES:
        if stores is None:
            raise ValueError(f"grouping by {by} needs the stores table")
        per = profit_by_product(sales, products, "store_id").join(
            stores.select("store_id", by), "store_id"
        )
    else:
        per = profit_by_product(sales, products, extra_product_columns=(by,)).where(F.col("matched"))
    return (
        per.groupBy(by)
        .agg(*margin_sums())
        .select(by, *margin_columns())
        .orderBy(F.asc_nulls_last(by))
    )
