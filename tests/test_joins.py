"""Join operators on small made-up inputs."""

from ledgerline.operators.joins import attach_metric, enrich, split_by_known_key


def test_enrich_keeps_unmatched_rows_and_drops_the_lookup_key(spark):
    facts = spark.createDataFrame([(1, "A"), (2, "zz"), (3, None)], "id int, code string")
    lookup = spark.createDataFrame([("A", "Alpha"), ("B", "Beta")], "c string, name string")
    got = sorted(tuple(r) for r in enrich(facts, lookup, [("code", "c")]).collect())
    assert got == [(1, "A", "Alpha"), (2, "zz", None), (3, None, None)]


def test_known_and_unknown_split_with_null_keys(spark):
    rows = spark.createDataFrame([("red", 1), ("red", 2), (None, 1), ("Red", 1)], "line string, station_id long")
    known = spark.createDataFrame([("red", 1)], "line string, station_id long")
    hit, miss = split_by_known_key(rows, known, ["line", "station_id"])
    assert sorted(tuple(r) for r in hit.collect()) == [("red", 1)]
    assert sorted((r.line or "", r.station_id) for r in miss.collect()) == [("", 1), ("Red", 1), ("red", 2)]


def test_attach_metric_defaults_to_zero_and_ignores_the_line(spark):
    board = spark.createDataFrame([("red", 1), ("blue", 1), ("green", 2)], "line string, station_id long")
    totals = spark.createDataFrame([(1, 7), (3, 9)], "station_id long, entries long")
    got = sorted(tuple(r) for r in attach_metric(board, totals, ["station_id"], "entries").select(
        "line", "station_id", "entries").collect())
    assert got == [("blue", 1, 7), ("green", 2, 0), ("red", 1, 7)]
