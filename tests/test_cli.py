"""The command-line runner lists jobs and writes a job's result."""

import tempfile

from hidromet.__main__ import jobs, main
from hidromet.plans.warehouse import open_warehouse, published_builds

from golden import write_golden


def test_every_job_takes_spark_and_folder():
    import inspect

    registry = jobs()
    assert "consumption_weather_by_period" in registry and "build_warehouse" in registry
    assert "session_warehouse" not in registry
    for fn in registry.values():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]


def test_main_writes_a_report(spark, data_dir, capsys):
    out = tempfile.mkdtemp(prefix="cli-") + "/kpis"
    assert main(["dashboard_kpis", f"{data_dir}/sf0.001", "--b", "2", "--output", out, "--format", "json"]) == 0
    rows = spark.read.json(out).collect()
    assert len(rows) == 1 and rows[0].bimestres >= 1
    assert main(["--list"]) == 0
    assert "borough_ranking" in capsys.readouterr().out


def test_load_from_csv_then_again_then_forced(spark, capsys):
    folder = write_golden(spark, tempfile.mkdtemp(prefix="cli-csv-") + "/t")
    root = f"{folder}/almacen"
    load = ["build_warehouse", f"{folder}/none", "--root", root, "--consumption-csv", f"{folder}/consumo.csv", "--weather-csv", f"{folder}/clima.csv"]
    assert main(load) == 0 and "fact_consumo_agua\t8" in capsys.readouterr().out
    assert main(load) == 0 and len(published_builds(spark, root)) == 1
    assert main([*load, "--force"]) == 0 and len(published_builds(spark, root)) == 2
    assert open_warehouse(spark, root)["fact_consumo_agua"].count() == 8


def test_printed_rows_and_borough_name(spark, data_dir, capsys):
    assert main(["lookup_borough", f"{data_dir}/sf0.001", "--nombre", "cerro indigo"]) == 0
    assert "Cerro" in capsys.readouterr().out
