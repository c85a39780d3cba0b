"""Seeded generators of the three dimension tables, at any size.

They produce the value domains of the star's sample data (five cities,
four regions, six categories, twenty brands, prices of 5 to 200 scaled for
electronics and clothing) with Spark jobs.  Every random value is a hash
of (seed, field, id), so the rows depend only on the seed and the size,
never on partitioning.  ``plans.generate.synthesize_sales`` draws sales
lines over any customer, store and product tables, these included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value domains of the sample data.
CITIES = ("New York", "Los Angeles", "Chicago", "Houston", "Phoenix")
REGIONS = ("North", "South", "East", "West")
CATEGORIES = ("Electronics", "Clothing", "Home & Garden", "Books", "Toys", "Sports")
N_BRANDS = 20
BASE_PRICE_RANGE = (5.00, 200.00)
# Category price multipliers, drawn uniformly from these ranges.
PRICE_MULTIPLIERS = {"Electronics": (1.2, 2.0), "Clothing": (0.5, 1.5)}
COST_SHARE = 0.6
SIGNUP_DAYS_BEFORE = 365


def _hash(seed: int, field: str, key: str = "id") -> Column:
    return F.xxhash64(F.lit(seed), F.lit(field), F.col(key))


def _choice(seed: int, field: str, values) -> Column:
    idx = F.pmod(_hash(seed, field), F.lit(len(values))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _uniform(seed: int, field: str, low: float, high: float) -> Column:
    """A uniform double in [low, high) from 53 bits of the hash."""
    bits = F.shiftright(_hash(seed, field), 11).cast("double")
    u = F.when(bits < 0, bits + 2.0**53).otherwise(bits) / 2.0**53
    return F.lit(low) + u * F.lit(high - low)


def generate_customers(
    spark: SparkSession, n: int = 500, sales_start: str = "2023-01-01", seed: int = 0
) -> DataFrame:
    """Customers 1..n with names and email from the id, a city, and a signup
    0..365 days before sales begin."""
    days = F.pmod(_hash(seed, "signup"), F.lit(SIGNUP_DAYS_BEFORE + 1)).cast("int")
    return spark.range(1, n + 1).select(
        F.col("id").alias("customer_id"),
        F.concat(F.lit("Customer_"), F.col("id")).alias("first_name"),
        F.concat(F.lit("Lastname_"), F.col("id")).alias("last_name"),
        F.concat(F.lit("customer"), F.col("id"), F.lit("@example.com")).alias("email"),
        _choice(seed, "city", CITIES).alias("city"),
        F.date_sub(F.to_date(F.lit(sales_start)), days).alias("signup_date"),
    )


def generate_stores(spark: SparkSession, n: int = 10, seed: int = 0) -> DataFrame:
    """Stores 1..n with names from the id and an independently drawn city
    and region."""
    return spark.range(1, n + 1).select(
        F.col("id").alias("store_id"),
        F.concat(F.lit("Store_"), F.col("id")).alias("store_name"),
        _choice(seed, "city", CITIES).alias("city"),
        _choice(seed, "region", REGIONS).alias("region"),
        F.concat(F.lit("Manager_"), F.col("id")).alias("manager_name"),
    )


def generate_products(spark: SparkSession, n: int = 200, seed: int = 0) -> DataFrame:
    """Products 1..n: a category, a brand, a base price scaled for some
    categories, and a cost of 60% of the unrounded price; both rounded to
    cents."""
    category = _choice(seed, "category", CATEGORIES)
    base = _uniform(seed, "price", *BASE_PRICE_RANGE)
    multiplier = F.lit(1.0)
    for name, (low, high) in PRICE_MULTIPLIERS.items():
        multiplier = F.when(F.col("category") == name, _uniform(seed, f"mult:{name}", low, high)).otherwise(
            multiplier
        )
    brand = F.pmod(_hash(seed, "brand"), F.lit(N_BRANDS)) + 1
    return (
        spark.range(1, n + 1)
        .select("id", category.alias("category"), base.alias("base"), brand.alias("brand_no"))
        .withColumn("price", F.col("base") * multiplier)
        .select(
            F.col("id").alias("product_id"),
            F.concat(F.lit("Product_"), F.col("id")).alias("product_name"),
            "category",
            F.concat(F.lit("Brand_"), F.col("brand_no")).alias("brand"),
            F.round(F.col("price") * COST_SHARE, 2).cast("decimal(10,2)").alias("unit_cost"),
            F.round("price", 2).cast("decimal(10,2)").alias("unit_price"),
        )
    )
