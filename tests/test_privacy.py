"""Tests for k-anonymity: group size counts distinct subscribers, and locations are suppressed for small groups."""

from tests.support import assert_rows_equal, create_df
from trailgauge.operators.movement import privacy


def test_small_flows_are_rolled_up_without_losing_moves(spark):
    moves = [
        *[("1", "A", "B", 2), ("2", "A", "B", 1)],
        *[("1", "A", "X", 900), ("1", "A", "X", 1), ("3", "B", "X", 1)],
        *[("4", "X", "A", 1), ("4", "X", "B", 1), ("5", "Unregistered", "A", 1)],
        *[("1", "A", "A", 1), ("2", "A", "A", 1)],
    ]
    flows = privacy.anonymous_flows(
        create_df(
            spark, moves, "imsi string, loc string, next_loc string, weight bigint"
        ),
        create_df(
            spark,
            [("A", "North"), ("A", None), ("B", "North"), ("X", "South")],
            "loc string, district string",
        ),
        min_crowd=2,
    )
    assert_rows_equal(
        flows,
        [
            ("place", "A", "B", 2, 3),
            ("district", "North", "South", 2, 902),
            ("network", "", "", 2, 3),
        ],
    )


def test_reidentification_risk_ignores_order_of_known_locations(spark):
    histories = {"1": "AAAB", "2": "ABBB", "3": "AAC", "4": "A"}
    visits = create_df(
        spark,
        [(imsi, loc) for imsi in histories for loc in histories[imsi]],
        "imsi string, loc string",
    )
    assert_rows_equal(
        privacy.reidentification_risk(visits, 2, min_crowd=3),
        [(1, 4, 1, 1, 0.25), (2, 4, 2, 4, 1.0)],
    )
