from ledgerline.cli import main, report_functions
from tests.conftest import scale_dir


def test_reports_are_listed_by_name():
    names = report_functions()
    assert {"status_board", "incident_hourly_type_counts", "entries_forecast"} <= set(names)
    assert "land_call_feed" not in names


def test_report_writes_its_table(spark, scratch_dir):
    out = f"{scratch_dir}/weather"
    main(["report", "current_weather", "--tables", scale_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 1
