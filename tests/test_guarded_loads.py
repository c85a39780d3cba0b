"""Loads from CSV files and of feeds with rows that break the constraints."""

import datetime as dt

from retailstar import jobs


def test_csv_load_reports_the_rows_of_the_plain_load(spark, odd_dir):
    plain = {r.table_name: r.row_count for r in jobs.load_star(spark, odd_dir, "plain_load").collect()}
    for _ in range(2):
        totals = {r.table_name: r for r in jobs.load_star_csv(spark, odd_dir, "csv_load").collect()}
        assert {t: r.row_count for t, r in totals.items()} == plain
    for table in plain:
        old, new = spark.table(f"plain_load.{table}").drop("created_at"), spark.table(f"csv_load.{table}").drop("created_at")
        assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()
    fact = spark.table("csv_load.sales_fact").toPandas()
    assert totals["sales_fact"].null_count == fact.isna().sum().sum() and totals["sales_fact"].text_length == 0
