"""Long logs are cut into more partitions, not into larger ones, and give the same rows."""

import pytest

from ledgerline.operators import counts
from ledgerline.plans import board, entries, forecast, health
from tests.conftest import rows_of_spark, scale_dir


@pytest.mark.parametrize("report", [entries.entries_running_totals, entries.station_totals_from_changelog, board.board_feed_union,
                                    health.feed_health_daily, forecast.entries_forecast])
def test_partitions_grow_with_the_log(spark, monkeypatch, report):
    base = scale_dir("sf0.001")
    expected = rows_of_spark(report(spark, base))
    monkeypatch.setattr(counts, "MESSAGES_PER_TASK", 100)
    cut = []
    tasks_for = counts.tasks_for
    for module in (counts, board, health, entries.running_count.__globals__):
        put = monkeypatch.setitem if isinstance(module, dict) else monkeypatch.setattr
        put(module, "tasks_for", lambda log: cut.append(tasks_for(log)) or cut[-1])
    assert rows_of_spark(report(spark, base)) == expected
    assert max(n or 0 for n in cut) > 8


def test_short_logs_keep_the_sessions_partitions(spark):
    assert counts.tasks_for(spark.range(1000)) is None


def test_long_logs_are_cut_finer_than_one_partition_for_each_core(spark, monkeypatch):
    monkeypatch.setattr(counts, "MESSAGES_PER_TASK", 100)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert counts.tasks_for(spark.range(1750)) == 18
        plan = entries.entries_running_totals(spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    # The numbered rows are joined to the counts before their bucket in partitions of their own number.
    assert "REPARTITION_BY_NUM" in plan
