"""Declared schemas of the raw feeds and of the warehouse tables.

The raw feeds are read with these types rather than inferred ones, so a
feed whose columns drift fails at read time instead of loading wrong
values.  The warehouse declarations (lengths, required columns, defaults
and comments) drive :func:`retailstar.sources.sinks.create_star_tables` and
the integrity checks in :mod:`retailstar.operators.checks`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

SALES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("total_amount", T.DecimalType(14, 2)),
        T.StructField("discount_amount", T.DecimalType(10, 2)),
        T.StructField("promotion_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

STORES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("manager_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("unit_cost", T.DecimalType(12, 2)),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

REGION_TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("target_month", T.DateType()),
        T.StructField("monthly_target", T.IntegerType()),
    ]
)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

FEED_SCHEMAS = {
    "sales_transactions": SALES_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "stores": STORES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "region_targets": REGION_TARGETS_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
}

# The fact table as the warehouse stores it (what the fact build produces).
SALES_FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("profit", T.DecimalType(12, 2)),
        T.StructField("discount_amount", T.DecimalType(10, 2)),
        T.StructField("promotion_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class ColumnSpec:
    """One declared warehouse column."""

    name: str
    sql_type: str
    required: bool = False
    default: str | None = None
    comment: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """One declared warehouse table."""

    name: str
    comment: str
    columns: tuple[ColumnSpec, ...]
    primary_key: str


# The warehouse star schema as declared: column types, NOT NULL columns,
# defaults and comments.
WAREHOUSE_TABLES: tuple[TableSpec, ...] = (
    TableSpec(
        "dim_customer",
        "One row per version of a customer",
        (
            ColumnSpec("customer_id", "BIGINT", True, comment="Customer key"),
            ColumnSpec("first_name", "VARCHAR(100)", True),
            ColumnSpec("last_name", "VARCHAR(100)", True),
            ColumnSpec("email", "VARCHAR(255)"),
            ColumnSpec("city", "VARCHAR(100)"),
            ColumnSpec("signup_date", "DATE", True),
            ColumnSpec("created_at", "TIMESTAMP_NTZ", default="LOCALTIMESTAMP()"),
        ),
        "customer_id",
    ),
    TableSpec(
        "dim_store",
        "One row per store, with its region",
        (
            ColumnSpec("store_id", "BIGINT", True, comment="Store key"),
            ColumnSpec("store_name", "VARCHAR(255)", True),
            ColumnSpec("city", "VARCHAR(100)"),
            ColumnSpec("region", "VARCHAR(50)"),
            ColumnSpec("manager_name", "VARCHAR(255)"),
            ColumnSpec("created_at", "TIMESTAMP_NTZ", default="LOCALTIMESTAMP()"),
        ),
        "store_id",
    ),
    TableSpec(
        "dim_product",
        "One row per version of a product, with cost and list price",
        (
            ColumnSpec("product_id", "BIGINT", True, comment="Product key"),
            ColumnSpec("product_name", "VARCHAR(255)", True),
            ColumnSpec("category", "VARCHAR(100)"),
            ColumnSpec("brand", "VARCHAR(100)"),
            ColumnSpec("unit_cost", "DECIMAL(10,2)", True),
            ColumnSpec("unit_price", "DECIMAL(10,2)", True),
            ColumnSpec("created_at", "TIMESTAMP_NTZ", default="LOCALTIMESTAMP()"),
        ),
        "product_id",
    ),
    TableSpec(
        "dim_date",
        "One row per calendar day",
        (
            ColumnSpec("date_id", "DATE", True),
            ColumnSpec("full_date", "DATE", True),
            ColumnSpec("year", "INT"),
            ColumnSpec("quarter", "INT"),
            ColumnSpec("month", "INT"),
            ColumnSpec("month_name", "VARCHAR(10)"),
            ColumnSpec("day_of_month", "INT"),
            ColumnSpec("day_of_week", "INT"),
            ColumnSpec("day_name", "VARCHAR(10)"),
            ColumnSpec("is_weekend", "BOOLEAN"),
        ),
        "date_id",
    ),
    TableSpec(
        "sales_fact",
        "One row per product on a receipt",
        (
            ColumnSpec("transaction_id", "BIGINT", True),
            ColumnSpec("customer_id", "BIGINT", True),
            ColumnSpec("product_id", "BIGINT", True),
            ColumnSpec("store_id", "BIGINT", True),
            ColumnSpec("sale_date", "DATE", True),
            ColumnSpec("quantity", "INT", True),
            ColumnSpec("unit_price", "DECIMAL(10,2)", True),
            ColumnSpec("total_amount", "DECIMAL(12,2)", comment="Units times the price paid, discounts not taken off"),
            ColumnSpec(
                "profit",
                "DECIMAL(12,2)",
                comment="Line total less the units' cost; NULL if the cost is unknown",
            ),
            ColumnSpec("discount_amount", "DECIMAL(10,2)", default="0"),
            ColumnSpec("promotion_id", "BIGINT"),
            ColumnSpec("created_at", "TIMESTAMP_NTZ", default="LOCALTIMESTAMP()"),
        ),
        "transaction_id",
    ),
)
