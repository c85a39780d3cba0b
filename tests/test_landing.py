"""Validation of uploaded CSV lines."""

import datetime as dt
from decimal import Decimal as D

from retailstar.schema import LANDING_LINES_SCHEMA
from retailstar.sources.landing import landing_csv_load, landing_csv_rejects

HEADER = "transaction_id,customer_id,product_id,store_id,date,quantity,unit_price,total_amount"


def frame(spark, files):
    data = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(data, LANDING_LINES_SCHEMA)


def test_accepts_clean_file_with_bom_cr_spaces_and_blank_tail(spark):
    lines = frame(spark, {
        "a.csv": ["﻿" + HEADER + "\r", "1,2,3,4, 2024-02-11,2,10.50,21.00\r", "2,,3,4,2024-02-12,-1,5,-5", ""],
    })
    assert landing_csv_rejects(lines).count() == 0
    got = sorted(tuple(r) for r in landing_csv_load(lines).collect())
    assert got == [
        ("a.csv", 2, 1, 2, 3, 4, dt.date(2024, 2, 11), 2, D("10.50"), D("21.00")),
        ("a.csv", 3, 2, None, 3, 4, dt.date(2024, 2, 12), -1, D("5.00"), D("-5.00")),
    ]


def test_rejects_bad_values_and_counts_them(spark):
    # Invented upload lines for the test.
    lines = frame(spark, {
        "b.csv": [HEADER, "1,NA,3,4,2024-02-11,2,1.00,2.00", "2,2,3,4,2024-02-30,2,1.00,2.00",
                  "3,2,3,4,2024-02-11,1.5,1.00,2.00", "4,2,3,4,2024-02-11,2,1.005,2.00",
                  "5,2,3,4,2024-02-11,2,1.00", "6,2,3,4,11/02/2024,2,1.00,2.00",
                  "7,2,3,4,2024-02-11,2,1.00,2.00"],
        "c.csv": [HEADER.replace("store_id,date", "date,store_id"), "1,2,3,2024-02-11,4,2,1.00,2.00"],
    })
    report = {r.file_name: tuple(r)[1:] for r in landing_csv_rejects(lines).collect()}
    assert report == {"b.csv": (8, False, 6, 2), "c.csv": (2, True, 1, 1)}
    assert landing_csv_load(lines).count() == 0


def test_a_carriage_return_inside_a_line_is_invalid(spark):
    # Made-up upload lines for the test: the CR sits mid-line, not at the end.
    lines = frame(spark, {"d.csv": [HEADER, "1,2\r,3,4,2024-02-11,2,1.00,2.00"]})
    report = {r.file_name: (r.n_bad_lines, r.first_bad_line) for r in landing_csv_rejects(lines).collect()}
    assert report == {"d.csv": (1, 2)}


def test_a_file_without_line_1_and_a_doubled_carriage_return_are_rejected(spark):
    # Made-up upload lines for the test.
    good = "1,2,3,4,2024-02-11,2,1.00,2.00"
    lines = spark.createDataFrame(
        [("e.csv", 2, good), ("f.csv", 1, HEADER), ("f.csv", 2, good + "\r\r")], LANDING_LINES_SCHEMA
    )
    report = {r.file_name: tuple(r)[1:] for r in landing_csv_rejects(lines).collect()}
    assert report == {"e.csv": (1, True, 0, 1), "f.csv": (2, False, 1, 2)}
    assert landing_csv_load(lines).count() == 0
