import pytest

from ledgerline.plans import board
from tests.conftest import assert_same_rows, scale_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_board_matches_expected_sql(spark, scale):
    base = scale_dir(scale)
    assert assert_same_rows(board.status_board(spark, base), base, board.STATUS_BOARD_SQL) > 0
