import pytest

from ledgerline.plans import incidents as inc
from tests.conftest import assert_same_rows, scale_dir

CASES = [
    (inc.incident_hourly_type_counts, inc.HOURLY_TYPE_COUNTS_SQL),
    (inc.incident_daily_disposition_report, inc.DAILY_DISPOSITION_REPORT_SQL),
    (inc.distinct_calls, inc.DISTINCT_CALLS_SQL),
    (inc.calls_complete_rows, inc.COMPLETE_CALLS_SQL),
    (inc.call_descriptions, inc.CALL_DESCRIPTIONS_SQL),
    (inc.parsed_call_feed, inc.PARSED_CALL_FEED_SQL),
    (inc.quarantined_call_feed, inc.QUARANTINED_CALL_FEED_SQL),
    (inc.duplicate_call_report, inc.DUPLICATE_CALL_REPORT_SQL),
    (inc.call_lateness_profile, inc.CALL_LATENESS_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, scale, query, sql):
    base = scale_dir(scale)
    assert_same_rows(query(spark, base), base, sql) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hour_of_day_profile(spark, scale):
    base = scale_dir(scale)
    assert assert_same_rows(inc.incident_hour_of_day_profile(spark, base), base, inc.HOUR_OF_DAY_PROFILE_SQL) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_call_delay_by_disposition(spark, scale):
    base = scale_dir(scale)
    assert assert_same_rows(inc.call_delay_by_disposition(spark, base), base, inc.CALL_DELAY_BY_DISPOSITION_SQL) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_call_type_trend(spark, scale):
    base = scale_dir(scale)
    assert assert_same_rows(inc.call_type_trend(spark, base), base, inc.CALL_TYPE_TREND_SQL) > 0
