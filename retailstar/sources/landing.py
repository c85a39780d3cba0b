"""Validation of uploaded sales CSV files.

Uploaded files arrive as raw lines (file name, line number, text).  A file
is accepted only when its header is the declared one and every non-empty
data line parses against the declared types; an accepted file loads whole,
a rejected one not at all.  Lines are validated with column expressions in
one pass, and files are judged by a grouped aggregate, so a file holding
most of the lines is counted map-side rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# The header every uploaded sales file must carry, in this order.
EXPECTED_HEADER = (
    "transaction_id", "customer_id", "product_id", "store_id",
    "date", "quantity", "unit_price", "total_amount",
)

# Field kinds in header order.
_KINDS = ("bigint", "bigint", "bigint", "bigint", "date", "int", "money", "money")

# Field patterns; \z anchors at the very end, so a stray line terminator
# inside a field does not pass.
_INTEGER = r"^[+-]?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONEY = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"


def _typed(field: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, is valid) of one trimmed field; an empty field is a
    valid NULL."""
    if kind in ("bigint", "int"):
        value = F.when(field.rlike(_INTEGER), field.try_cast(kind))
    elif kind == "date":
        value = F.when(field.rlike(_DATE), F.try_to_date(field, "yyyy-MM-dd"))
    else:
        value = F.when(field.rlike(_MONEY), field.try_cast("decimal(12,2)"))
    return value, field.isNull() | value.isNotNull()


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Each line with its cleaned text, header check, typed fields and validity.

    A trailing carriage return is dropped from every line and a byte-order
    mark from the start of line 1.  Data lines need exactly eight fields;
    fields are trimmed of spaces and an empty field is NULL.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    text = F.when(F.col("line_number") == 1, F.regexp_replace(text, "^\\ufeff", "")).otherwise(text)
    df = lines.select("file_name", "line_number", text.alias("text"))
    fields = F.split("text", ",", -1)
    typed, valid = {}, [F.size(fields) == len(EXPECTED_HEADER)]
    for i, (name, kind) in enumerate(zip(EXPECTED_HEADER, _KINDS)):
        raw = F.nullif(F.trim(F.get(fields, i)), F.lit(""))
        value, ok = _typed(raw, kind)
        typed[name] = value
        valid.append(ok)
    is_valid = valid[0]
    for v in valid[1:]:
        is_valid = is_valid & F.coalesce(v, F.lit(False))
    is_data = (F.col("line_number") > 1) & (F.col("text") != "")
    return df.select(
        "file_name",
        "line_number",
        (F.col("line_number") == 1).alias("is_header"),
        (F.col("text") == ",".join(EXPECTED_HEADER)).alias("header_ok"),
        is_data.alias("is_data"),
        F.when(is_data, is_valid).alias("is_valid"),
        *[typed[n].alias(n) for n in EXPECTED_HEADER],
    )


def landing_file_report(lines: DataFrame) -> DataFrame:
    """Per file: line count, header verdict, bad data lines, first bad line."""
    parsed = parse_landing_lines(lines)
    bad_header = F.col("is_header") & ~F.col("header_ok")
    bad_line = F.col("is_data") & ~F.col("is_valid")
    good_header = F.max(F.coalesce(F.col("is_header") & F.col("header_ok"), F.lit(False)))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        (~good_header).alias("bad_header"),
        F.count_if(bad_line).alias("n_bad_lines"),
        # A file without its line 1 is bad from there on.
        F.when(~good_header, 1)
        .otherwise(F.min(F.when(bad_header | bad_line, F.col("line_number"))))
        .alias("first_bad_line"),
    )


def landing_csv_rejects(lines: DataFrame) -> DataFrame:
    """The uploaded files that fail validation, with where they fail."""
    report = landing_file_report(lines)
    return report.where(F.col("bad_header") | (F.col("n_bad_lines") > 0)).select(
        "file_name", "n_lines", "bad_header", "n_bad_lines",
        F.col("first_bad_line").cast("int").alias("first_bad_line"),
    ).orderBy("file_name")


def landing_csv_load(lines: DataFrame) -> DataFrame:
    """Typed rows of every non-empty data line of the accepted files."""
    report = landing_file_report(lines)
    accepted = report.where(~F.col("bad_header") & (F.col("n_bad_lines") == 0)).select("file_name")
    parsed = parse_landing_lines(lines).where(F.col("is_data"))
    # No hint: adaptive execution measures the accepted-file list once it
    # is computed and broadcasts it only if it is small; otherwise the
    # semi-join shuffles, splitting a file that holds most of the lines.
    return parsed.join(accepted, "file_name", "left_semi").select(
        "file_name", "line_number", *EXPECTED_HEADER
    )
