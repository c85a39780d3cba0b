"""Exports, loads and layouts: round trips and full replacement."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from retailstar.sources.feeds import Feeds


def test_csv_with_a_malformed_date_fails(spark, scratch):
    # A made-up sales file with an impossible date for the test.
    folder = os.path.join(scratch, "bad")
    os.makedirs(os.path.join(folder, "sales_transactions.csv"))
    with open(os.path.join(folder, "sales_transactions.csv", "part-0.csv"), "w") as fh:
        fh.write("transaction_id,customer_id,product_id,store_id,date,quantity,unit_price,total_amount\n")
        fh.write("1,2,3,4,2024-02-30,1,1.00,1.00\n")
    with pytest.raises(Exception):
        Feeds(spark, folder, fmt="csv").sales.collect()


def test_csv_with_reordered_columns_fails(spark, scratch):
    # A made-up sales file whose header swaps two columns, for the test.
    folder = os.path.join(scratch, "swapped")
    os.makedirs(os.path.join(folder, "sales_transactions.csv"))
    with open(os.path.join(folder, "sales_transactions.csv", "part-0.csv"), "w") as fh:
        fh.write("transaction_id,customer_id,product_id,date,store_id,quantity,unit_price,total_amount\n")
        fh.write("1,2,3,2024-02-11,4,1,1.00,1.00\n")
    with pytest.raises(Exception):
        Feeds(spark, folder, fmt="csv").sales.collect()


def test_scratch_folders_go_when_the_process_ends(scratch):
    script = (
        "from retailstar.session import builder, scratch_path\n"
        f"s = builder('local[1]', **{{'spark.checkpoint.dir': '{scratch}'}}).getOrCreate()\n"
        "path = scratch_path(s, 'left-over')\n"
        "s.range(3).write.parquet(path)\n"
        "assert s.read.parquet(path).count() == 3\n"
    )
    subprocess.run([sys.executable, "-c", script], check=True, timeout=120, capture_output=True)
    assert not [f for _, folders, _ in os.walk(scratch) for f in folders if f.startswith("left-over")]
