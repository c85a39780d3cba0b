"""When customers buy: distinct buyers of any period and how long they stay."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bytes of a bitmap: each covers 32,768 neighbouring customer ids.
_BITMAP = 4096
# Sales days that count for lifetimes; other dates are register clock errors.
FIRST_DAY, LAST_DAY = "2023-01-01", "2024-12-31"


def daily_buyers(sales: DataFrame) -> DataFrame:
    """One bitmap of the buyers of each ``sale_date`` for every ``bucket`` of
    neighbouring customer ids.

    Bitmaps of any days can be combined, and new days are added without
    reading older sales.  A day whose lines have no customer id keeps one row
    with an empty bitmap.
    """
    buyer = F.col("customer_id")
    return sales.groupBy(F.col("date").alias("sale_date"), F.bitmap_bucket_number(buyer).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(buyer)).alias("buyers")
    )


def buyers_between(daily: DataFrame, first: str, last: str) -> int:
    """The exact number of distinct buyers from ``first`` to ``last``, from
    :func:`daily_buyers` alone."""
    period = daily.where(F.col("sale_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    buckets = period.groupBy("bucket").agg(F.bitmap_or_agg("buyers").alias("buyers"))
    return buckets.agg(F.sum(F.bitmap_count("buyers"))).first()[0] or 0


def rolling_active_customers(daily: DataFrame, periods: Sequence[int] = (7, 30, 90, 365)) -> DataFrame:
    """Per sales day the distinct buyers of the ``periods`` (in days) that end
    with it, from :func:`daily_buyers` alone.

    Buckets are counted apart and added up, so a task holds the bitmaps of
    one bucket's days, whatever the number of customers.
    """
    days = sorted(r.sale_date for r in daily.select("sale_date").distinct().collect())  # one value a day
    numbers = np.array([d.toordinal() for d in days])
    names = [f"buyers_{p}d" for p in periods]

    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros((len(days), _BITMAP // 8), np.uint64)
        at = np.searchsorted(numbers, [d.toordinal() for d in rows["sale_date"]])
        own[at] = np.stack([np.frombuffer(b, np.uint64) for b in rows["buyers"]])
        # unions[k][i] has the buyers of the 2^k days from the i-th on; two
        # that overlap make up any period.
        unions = [own]
        while 2 ** len(unions) <= len(days):
            half = 2 ** (len(unions) - 1)
            unions.append(unions[-1][:-half] | unions[-1][half:])
        out = {"sale_date": days}
        for name, period in zip(names, periods, strict=True):
            first = np.searchsorted(numbers, numbers - period + 1)
            length = np.arange(len(days)) - first + 1
            level = np.frexp(length)[1] - 1
            out[name] = np.zeros(len(days), np.int64)
            for k in np.unique(level):
                i = np.flatnonzero(level == k)
                both = unions[k][first[i]] | unions[k][i - 2**k + 1]
                out[name][i] = np.bitwise_count(both).sum(axis=1)
        return pd.DataFrame(out)

    schema = "sale_date date, " + ", ".join(f"{n} bigint" for n in names)
    per_bucket = daily.groupBy("bucket").applyInPandas(counted, schema)
    return per_bucket.groupBy("sale_date").agg(*[F.sum(n).alias(n) for n in names]).orderBy("sale_date")


def buyer_survival(sales: DataFrame, silent_days: int = 90, month_days: int = 30) -> DataFrame:
    """The part of customers who still buy after each month since their first
    purchase (a Kaplan-Meier estimate).

    A customer without a sale in the last ``silent_days`` has stopped, on the
    day of the latest one.  The others are active to the end and only tell
    that they have lasted this long: they leave the customers at risk without
    counting as stopped.
    """
    last_day = F.lit(LAST_DAY).cast("date")
    dated = sales.where(F.col("customer_id").isNotNull() & F.col("date").between(FIRST_DAY, LAST_DAY))
    lives = dated.groupBy("customer_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    stopped = F.col("last") <= F.date_sub(last_day, silent_days)
    days = F.date_diff(F.when(stopped, F.col("last")).otherwise(last_day), F.col("first"))
    ended = lives.groupBy(F.floor(days / month_days).cast("int").alias("lifetime_month")).agg(
        F.count_if(stopped).alias("n_stopped"), F.count_if(~stopped).alias("n_active")
    )
    # From here on there is one row a month.
    months = ended.agg(F.max("lifetime_month").alias("longest")).where("longest IS NOT NULL")
    months = months.select(F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("lifetime_month"))
    every = months.join(ended, "lifetime_month", "left").na.fill(0)
    onward = Window.orderBy(F.desc("lifetime_month"))
    every = every.withColumn("n_at_risk", F.sum(F.col("n_stopped") + F.col("n_active")).over(onward))
    share = F.product(1 - F.col("n_stopped") / F.col("n_at_risk")).over(Window.orderBy("lifetime_month"))
    return every.select("lifetime_month", "n_at_risk", "n_stopped", "n_active", share.alias("survival_share"))

