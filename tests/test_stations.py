import pytest

from ledgerline.plans import stations as st
from tests.conftest import assert_same_rows, scale_dir

CASES = [
    (st.stops_load_validated, st.STOPS_VALIDATED_SQL),
    (st.stops_load_rejects, st.STOPS_REJECTS_SQL),
    (st.line_stations, st.LINE_STATIONS_SQL),
    (st.line_memberships, st.LINE_MEMBERSHIPS_SQL),
    (st.route_stations, st.ROUTE_STATIONS_SQL),
    (st.route_neighbours, st.ROUTE_NEIGHBOURS_SQL),
    (st.station_slugs, st.STATION_SLUGS_SQL),
    (st.board_ordering, st.BOARD_ORDERING_SQL),
    (st.hops_from_hub, st.HOPS_FROM_HUB_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, scale, query, sql):
    base = scale_dir(scale)
    assert_same_rows(query(spark, base), base, sql) > 0
