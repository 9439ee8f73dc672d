from ledgerline.operators.graph import hops_from, hops_on_routes
from ledgerline.plans import stations as st
from tests.conftest import rows_of_spark, scale_dir


def test_route_search_equals_plain_breadth_first_search(spark):
    base = scale_dir("sf0.01")
    nodes = st.route_stations(spark, base).select("station_id").dropDuplicates()
    plain = hops_from(spark, nodes, st.network_edges(spark, base), st.HUB_STATION)
    assert rows_of_spark(st.hops_from_hub(spark, base)) == rows_of_spark(plain)


def test_small_network_with_a_loop_and_an_island(spark):
    # Line x: 1-2-3-4-5; line y: 3-6-7-5 (a loop back to 5); line z: 8-9 (unreachable).
    rows = [("x", 1, 1), ("x", 2, 2), ("x", 3, 3), ("x", 4, 4), ("x", 5, 5),
            ("y", 3, 1), ("y", 6, 2), ("y", 7, 3), ("y", 5, 4),
            ("z", 8, 1), ("z", 9, 2)]
    routes = spark.createDataFrame(rows, "line string, station_id long, position int")
    got = {r.station_id: r.hops for r in hops_on_routes(spark, routes, 1).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 3, 7: 4}
    got6 = {r.station_id: r.hops for r in hops_on_routes(spark, routes, 6).collect()}
    assert got6 == {6: 0, 3: 1, 7: 1, 5: 2, 2: 2, 4: 2, 1: 3}
