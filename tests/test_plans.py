"""Physical plans: broadcasts are bounded, no Python runs per row, filters reach the scan."""

import tempfile

import pytest

from hidromet.operators import reports as rep
from hidromet.operators.warehouse_tables import consumption_rows
from hidromet.plans import analytics, dashboard, inputs, maps, reports
from hidromet.plans import warehouse as wh
from hidromet.sources.tables import read_table


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        reports.consumption_weather_by_period,
        reports.kpis_by_bimester,
        dashboard.borough_ranking_by_bimester,
        maps.borough_map_layer,
        maps.normalize_names,
        analytics.approx_consumption_quantiles,
        analytics.forecast_period_consumption,
    ],
)
def test_no_python_in_the_plan(spark, data_dir, job):
    text = formatted(job(spark, f"{data_dir}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = formatted(reports.consumption_by_period(spark, f"{data_dir}/sf0.001"))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line and "consumo" in text)
    for col in ("consumo_total", "consumo_prom", "fecha_referencia"):
        assert col in schema_line
    for unused in ("consumo_total_mixto", "latitud", "consumo_prom_no_dom"):
        assert unused not in schema_line


def test_record_filters_are_pushed_into_the_scan(spark, data_dir):
    text = formatted(reports.consumption_by_period(spark, f"{data_dir}/sf0.001"))
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line)
    for col in ("fecha_referencia", "alcaldia", "colonia", "indice_des"):
        assert f"IsNotNull({col})" in pushed


def test_bimester_filter_is_applied_before_the_join(spark, data_dir):
    df = rep.kpis(inputs.period_report(spark, f"{data_dir}/sf0.001"), b=2)
    text = formatted(df)
    assert "bimestre" in text and "= 2)" in text


def test_dimension_joins_are_broadcast(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    root = tempfile.mkdtemp(prefix="plan-wh-")
    wh.load_warehouse(spark, read_table(spark, folder, "consumo_crudo"), read_table(spark, folder, "clima_crudo"), root)
    rows = consumption_rows(wh.open_warehouse(spark, root))
    text = formatted(rows)
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text


def test_aggregations_are_partial_before_the_shuffle(spark, data_dir):
    text = formatted(reports.consumption_by_borough_period(spark, f"{data_dir}/sf0.001"))
    assert "partial_sum" in text and "partial_count" in text


def test_dimensions_come_from_one_scan_of_each_input(spark, data_dir):
    from hidromet.operators.dimensions import dimension_candidate_rows

    folder = f"{data_dir}/sf0.001"
    rows = dimension_candidate_rows(read_table(spark, folder, "consumo_crudo"), read_table(spark, folder, "clima_crudo"))
    text = formatted(rows)
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 2
    assert "Expand" in text


def test_snapshot_reads_no_raw_table_in_its_final_plan(spark, data_dir):
    text = formatted(dashboard.dashboard_snapshot(spark, f"{data_dir}/sf0.001"))
    assert "Scan parquet" not in text
