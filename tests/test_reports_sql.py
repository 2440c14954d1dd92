"""Panel reports, feature statistics and streams against their DuckDB reference SQL."""

import pytest

from helpers import assert_same, duck
from panelcast.plans import features, readings, reports
from panelcast.plans.sql_reference import reference_sql
from panelcast.streaming import readings as streams


def test_exact_medians_match_duckdb(spark, data_dir):
    from panelcast.config import READING_MEASURES

    con = duck(data_dir)
    got = {r.measure: (r.n, r.median) for r in readings.exact_measure_medians_job(spark, data_dir).collect()}
    for m in READING_MEASURES:
        n, med = con.sql(
            f"SELECT count({m}), quantile_cont({m}, 0.5) FROM pollution_readings WHERE {m} IS NOT NULL AND NOT isnan({m})"
        ).fetchall()[0]
        assert got[m][0] == n
        assert got[m][1] == pytest.approx(med, rel=1e-12)


def test_approx_medians_rank_within_bound(spark, data_dir):
    from panelcast.config import READING_MEASURES

    con = duck(data_dir)
    got = {r.measure: (r.n, r.median) for r in readings.approx_measure_medians_job(spark, data_dir).collect()}
    for m in READING_MEASURES:
        n, below, at = con.sql(
            f"SELECT count(*), count(*) FILTER (WHERE {m} < {got[m][1]!r}), count(*) FILTER (WHERE {m} = {got[m][1]!r}) "
            f"FROM pollution_readings WHERE {m} IS NOT NULL AND NOT isnan({m})"
        ).fetchall()[0]
        assert got[m][0] == n and at >= 1
        # Some rank held by the median value, below+1 .. below+at, lies within 0.01 n of n/2.
        lo, hi = below + 1, below + at
        assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n, (m, lo, hi, n)


@pytest.mark.parametrize("chunk_rows", [1, 7, 100])
def test_late_readings_carry_across_small_chunks(spark, odd_dir, chunk_rows):
    expected = duck(odd_dir).sql(reference_sql("late_readings")).df()
    got = readings.late_readings(readings.read_table(spark, odd_dir, "pollution_readings"), chunk_rows=chunk_rows)
    assert_same(got, expected)
