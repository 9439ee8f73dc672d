"""Follow-up, health, lateness, ridership and train reports against SQL over the same tables."""

import shutil

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import followup, health, incidents, lateness, ridership, trains, unusual
from ledgerline.plans.demand import daily_ridership_rounded, expected_entries_demand
from tests.conftest import assert_same_rows, scale_dir

REPORTS = [(followup.disposition_backlog, followup.DISPOSITION_BACKLOG_SQL), (followup.repeat_call_places, followup.REPEAT_CALL_PLACES_SQL),
           (health.feed_health_daily, health.FEED_HEALTH_SQL), (lateness.late_calls_set_aside, lateness.LATE_CALLS_SQL),
           (ridership.monthly_ridership_from_entries, ridership.MONTHLY_RIDERSHIP_SQL), (trains.train_register, trains.TRAIN_REGISTER_SQL),
           (trains.train_outages, trains.TRAIN_OUTAGES_SQL), (unusual.unusual_entry_hours, unusual.UNUSUAL_ENTRY_HOURS_SQL)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", REPORTS, ids=[report.__name__ for report, _ in REPORTS])
def test_report_matches_sql(spark, name, report, sql):
    assert assert_same_rows(report(spark, scale_dir(name)), scale_dir(name), sql) > 0


def test_on_time_and_late_incidents_are_all_incidents(spark):
    base = scale_dir("sf0.01")
    count = lambda df: df.agg(F.sum("count")).first()[0]
    on_time, late = lateness.incident_hourly_counts_late_cutoff(spark, base), lateness.late_calls_set_aside(spark, base)
    assert count(on_time) + late.count() == count(incidents.incident_hourly_type_counts(spark, base)) and late.count() > 0


def test_demand_reports_read_the_new_averages(spark, scratch_dir):
    base, out = scale_dir("sf0.001"), ridership.write_monthly_ridership(spark, scale_dir("sf0.001"), f"{scratch_dir}/tables")
    shutil.copy(f"{base}/hour_profile.parquet", f"{out}/hour_profile.parquet")
    assert daily_ridership_rounded(spark, out).count() > 0 and expected_entries_demand(spark, out).count() > 0
