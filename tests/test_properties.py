"""Property checks: keyed last-write-wins tables equal a sequential fold in any input order."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators.counts import first_by_key, latest_by_key

ROWS = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 30), st.integers(0, 3), st.one_of(st.none(), st.text("abc", max_size=3))),
    min_size=1, max_size=40, unique_by=lambda r: (r[1], r[2]))


def _fold(rows, keep_last=True):
    table = {}
    for key, seq, part, value in sorted(rows, key=lambda r: (r[1], r[2]), reverse=not keep_last):
        table[key] = value
    return table


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, seed=st.randoms())
def test_latest_and_first_by_key_equal_a_sequential_fold(spark, rows, seed):
    shuffled = rows[:]
    seed.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "k int, seq int, part int, v string").repartition(3)
    latest = {r.k: r.v for r in latest_by_key(df, ["k"], ["seq", "part"], ["v"]).collect()}
    first = {r.k: r.v for r in first_by_key(df, ["k"], ["seq", "part"], ["v"]).collect()}
    assert latest == _fold(rows, keep_last=True)
    assert first == _fold(rows, keep_last=False)


MOVES = st.lists(
    st.fixed_dictionaries({
        "key_ms": st.integers(0, 20), "kafka_partition": st.integers(0, 1),
        "station_id": st.integers(1, 4), "train_id": st.sampled_from(["T1", "T2", "T3"]),
        "direction": st.sampled_from(["a", "b", "z"]), "line": st.sampled_from(["red", "blue"]),
        "train_status": st.sampled_from(["in_service", None]),
        "prev_station_id": st.one_of(st.none(), st.integers(1, 4)),
        "prev_direction": st.sampled_from([None, "a", "b"])}),
    min_size=1, max_size=30)


def _occupancy_model(moves):
    platforms = {}
    for m in sorted(moves, key=lambda m: (m["key_ms"], m["kafka_partition"], m["log_offset"])):
        if m["prev_station_id"] is not None and m["prev_direction"] is not None:
            platforms[(m["line"], m["prev_station_id"], "a" if m["prev_direction"] == "a" else "b")] = (None, None)
        platforms[(m["line"], m["station_id"], "a" if m["direction"] == "a" else "b")] = (
            m["train_id"], m["train_status"])
    return platforms


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(moves=MOVES, seed=st.randoms())
def test_occupancy_equals_a_sequential_model(spark, moves, seed):
    from ledgerline.operators.state import occupancy
    from ledgerline.schemas import ARRIVALS_SCHEMA
    for offset, m in enumerate(moves):
        m["log_offset"], m["topic"] = offset, "t"
    shuffled = moves[:]
    seed.shuffle(shuffled)
    df = spark.createDataFrame([tuple(m[f.name] for f in ARRIVALS_SCHEMA.fields) for m in shuffled],
                               ARRIVALS_SCHEMA).repartition(3)
    got = {(r.line, r.station_id, r.direction): (r.train_id, r.train_status) for r in occupancy(df).collect()}
    assert got == _occupancy_model(moves)
