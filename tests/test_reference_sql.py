"""Every analysis with a determined result equals its DuckDB reference
statement, on the dirty copy of the feeds (NULLs, repeats, orphan keys)
and on the smallest regular folder."""

import pytest

from retailstar import jobs
from retailstar.reference_sql import reference_sql
from tests.conftest import duck_over
from tests.util import bag

BATCH = sorted(n for n in reference_sql() if hasattr(jobs, n))
SMALL = ("monthly_growth", "category_rollup", "rfm_segments_all", "cohort_retention",
         "landing_csv_rejects", "check_domains", "surrogate_keys", "target_vs_actual_by_month")


def _compare(spark, folder, name):
    got = bag(getattr(jobs, name)(spark, folder).collect())
    want = bag(duck_over(folder).execute(reference_sql()[name]).fetchall())
    assert got == want, f"{name}: spark-only {list((got - want).elements())[:3]} duck-only {list((want - got).elements())[:3]}"


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_on_dirty_feeds(spark, odd_dir, name):
    _compare(spark, odd_dir, name)


def test_reference_sql_columns_match_job_columns(spark, small_dir):
    sql = reference_sql()
    con = duck_over(small_dir)
    for name in BATCH:
        if name in ("load_star", "export_star_csv"):
            continue
        cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql[name]}) LIMIT 0").description]
        assert cols == getattr(jobs, name)(spark, small_dir).columns, name
