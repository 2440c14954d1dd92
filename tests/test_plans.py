"""Physical plans: no Python stage outside model training and scoring, no single-partition shuffle."""

import pytest

from panelcast.plans import features, health, panel, readings, reports, spine

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF"]

QUERIES = {
    "state_aqi_spine": spine.spine_from_tables,
    "duplicate_county_years": spine.duplicate_county_years_job,
    "cardio_state_year": health.cardio_state_year_job,
    "resp_state_year": health.resp_state_year_job,
    "pollution_state_year": readings.pollution_state_year_job,
    "county_year_pollution": readings.county_year_pollution_job,
    "state_year_coverage": readings.state_year_coverage_job,
    "late_readings": readings.late_readings_job,
    "repeated_readings": readings.repeated_readings_job,
    "reading_date_audit": readings.reading_date_audit_job,
    "state_panel": lambda s, d: panel.build_panel(panel.load_tables(s, d)),
    "panel_gap_report": panel.panel_gap_report_job,
    "resp_state_year_grid": reports.resp_state_year_grid_job,
    "region_map_frames": reports.region_map_frames_job,
    "state_last_year": reports.state_last_year_job,
    "training_windows_resp": features.training_windows_resp_job,
    "latest_windows": features.latest_windows_job,
    "what_if_inputs": features.what_if_inputs_job,
    "forecast_frame": features.forecast_frame_job,
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_stays_in_the_jvm_and_partitioned(spark, small_dir, name):
    plan = physical_plan(QUERIES[name](spark, small_dir))
    for node in PYTHON_NODES:
        assert node not in plan, (name, node)
    assert "SinglePartition" not in plan, name


def test_reading_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = physical_plan(readings.pollution_state_year_job(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "reading_date" in line][0]
    assert "address" not in scan and "city" not in scan and "county" not in scan
    assert "IsNotNull(state)" in scan


def test_correlations_read_each_row_once(spark):
    from panelcast.operators.stats import pair_moments

    plan = physical_plan(pair_moments(spark.range(9).selectExpr("id * 1.0 x", "id % 3 y"), [("x", "y"), ("x", "x")]))
    assert not any(node in plan for node in ("Join", "Generate", "Expand", "Union"))
