"""Streaming jobs over arriving sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailstar.functions.dates import month_start
from retailstar.functions.money import line_cents, money_from_cents
from retailstar.operators.facts import build_sales_fact
from retailstar.schema import SALES_SCHEMA
from retailstar.session import hadoop_path, latest_complete

# Published results that stay, for readers that began before the newest.
KEPT_RESULTS = 3


def arriving_sales(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the sales Parquet files that land in ``landing``,
    oldest file first."""
    reader = spark.readStream.schema(SALES_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )


def start_fact_load(
    sales_stream: DataFrame,
    products: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Append fact rows for every arriving sales line to the Parquet table
    at ``target``.

    Each line becomes fact rows exactly as the batch load builds them, via
    a stream-static join with the products table; ``created_at`` is the
    micro-batch time.  The file sink's commit log makes each batch land
    exactly once across restarts.
    """
    fact = build_sales_fact(sales_stream, products)
    writer = (
        fact.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    return _trigger(writer, available_now).start()


def _publish(result: str):
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The whole aggregate is written anew each batch; a replayed batch
        # writes the same result, so restarts cannot double-count.
        newest, _ = latest_complete(batch.sparkSession, result)
        written.append(f"{result}/{newest + 1:012d}")
        batch.write.parquet(written[-1])
        while len(written) > KEPT_RESULTS:
            files, old = hadoop_path(batch.sparkSession, written.pop(0))
            files.delete(old, True)

    return publish


def read_result(spark: SparkSession, result: str) -> DataFrame:
    """The latest complete result that a running aggregate has published to
    the folder ``result``."""
    return spark.read.parquet(latest_complete(spark, result)[1] or result)


def monthly_revenue_stream(sales_stream: DataFrame) -> DataFrame:
    """Running revenue per sale month of a sales stream."""
    return sales_stream.groupBy(month_start("date").alias("sale_month")).agg(
        F.sum(line_cents()).alias("cents")
    ).select("sale_month", money_from_cents("cents").alias("monthly_revenue"))


def daily_region_revenue_stream(sales_stream: DataFrame, stores: DataFrame) -> DataFrame:
    """Running revenue per store region and sale day of a sales stream.

    The stores table is joined statically.
    """
    regions = stores.select("store_id", "region")
    joined = sales_stream.join(regions, "store_id")
    return joined.groupBy("region", F.col("date").alias("sale_date")).agg(
        F.sum(line_cents()).alias("cents")
    ).select("region", "sale_date", money_from_cents("cents").alias("daily_sales"))


def _start_aggregate(agg: DataFrame, result: str, checkpoint: str, available_now: bool):
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish(result))
    )
    return _trigger(writer, available_now).start()


def start_monthly_revenue(
    sales_stream: DataFrame, result: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the monthly revenue table at ``result`` current as lines arrive."""
    return _start_aggregate(monthly_revenue_stream(sales_stream), result, checkpoint, available_now)


def start_daily_region_revenue(
    sales_stream: DataFrame,
    stores: DataFrame,
    result: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the daily regional revenue table at ``result`` current."""
    agg = daily_region_revenue_stream(sales_stream, stores)
    return _start_aggregate(agg, result, checkpoint, available_now)
