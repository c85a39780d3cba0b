"""Typed readers for the raw retail feeds.

A feed folder holds one Parquet dataset per feed, named ``<feed>.parquet``.
Each feed is read with its declared schema, so only the referenced columns
reach the scan and filters push down to the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.schema import FEED_SCHEMAS

# Columns of each feed in its CSV layout (the layout ``export_star_csv``
# writes); the other feed columns are absent from CSV files.
CSV_COLUMNS = {
    "customers": ("customer_id", "first_name", "last_name", "email", "city", "signup_date"),
    "stores": ("store_id", "store_name", "city", "region", "manager_name"),
    "products": ("product_id", "product_name", "category", "brand", "unit_cost", "unit_price"),
    "sales_transactions": (
        "transaction_id", "customer_id", "product_id", "store_id", "date",
        "quantity", "unit_price", "total_amount",
    ),
}


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed (``sales_transactions``, ``customers``, ...) from a folder."""
    schema = FEED_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a header-carrying CSV file or folder.

    With a schema, header names are checked against it (a reordered file
    fails rather than binding columns by position) and malformed values
    fail the read.  Without one, types are inferred.  Leading and trailing
    spaces inside values are kept, an unquoted empty field is NULL and a
    quoted empty field an empty string.
    """
    reader = (
        spark.read.option("header", True)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("escape", '"')
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return (
        reader.schema(schema)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_feed_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed from ``<folder>/<feed>.csv`` in its CSV layout.

    The header must name the layout's columns in layout order, so a file
    with reordered columns fails instead of loading values into the wrong
    columns; values are parsed with the declared types and a malformed
    value fails the read.
    Columns the layout lacks come back as NULL, so the frame has the same
    schema as the Parquet feed.
    """
    full = FEED_SCHEMAS[name]
    wanted = CSV_COLUMNS[name]
    layout = T.StructType([f for f in full.fields if f.name in wanted])
    df = read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", layout)
    return df.select(
        *[
            F.col(f.name) if f.name in wanted else F.lit(None).cast(f.dataType).alias(f.name)
            for f in full.fields
        ]
    )


@dataclass
class Feeds:
    """The raw feeds of one folder, read lazily.

    ``fmt`` is ``"parquet"`` (``<feed>.parquet``) or ``"csv"``
    (``<feed>.csv`` in the CSV layout, for the four star feeds).
    """

    spark: SparkSession
    folder: str
    fmt: str = "parquet"

    def _read(self, name: str) -> DataFrame:
        if self.fmt == "csv":
            return read_feed_csv(self.spark, self.folder, name)
        return read_feed(self.spark, self.folder, name)

    @cached_property
    def sales(self) -> DataFrame:
        return self._read("sales_transactions")

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("customers")

    @cached_property
    def stores(self) -> DataFrame:
        return self._read("stores")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def region_targets(self) -> DataFrame:
        return self._read("region_targets")

    @cached_property
    def landing_lines(self) -> DataFrame:
        return self._read("landing_lines")
