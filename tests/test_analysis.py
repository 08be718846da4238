"""Test the analytical queries on small synthetic datasets with hand-calculated results."""

from datetime import date, timedelta

import pytest

from creaseline.catalog import all_queries
from tests.compare import assert_same_rows
from tests.made_up import DAY, ball, match, write_feeds

QUERIES = all_queries()


def over(over_num: int, *deliveries: dict, **overrides) -> list[dict]:
    return [
        row | overrides | {"over_num": over_num, "ball_num": n}
        for n, row in enumerate(deliveries, 1)
    ]


def wicket(batter: str, dismissal_kind: str, **overrides) -> dict:
    return (
        ball(batter=batter, player_dismissed=batter, dismissal_kind=dismissal_kind)
        | overrides
    )


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


# Cy bowls a maiden (the only run is a bye) and takes a hat-trick that spans two overs and a wide.
# Di's first delivery is recorded as a four and later corrected to a six.
BALLS = [
    *over(
        0,
        ball(),
        ball(),
        ball(total_runs=1, byes=1),
        ball(),
        ball(),
        wicket("Ash", "bowled"),
    ),
    *over(1, ball(runs=4, batter="Bo", non_striker="Ed"), bowler="Di"),
    *over(
        2,
        wicket("Ed", "Caught", fielder="Di"),
        ball(batter="Flo", total_runs=1, wides=1),
        wicket("Flo", "lbw"),
        wicket("Gil", "run out", player_dismissed="Bo", batsman_runs=1, total_runs=1),
    ),
    *over(1, ball(runs=6, batter="Bo", non_striker="Ed"), bowler="Di"),
    ball(
        runs=4,
        inning=2,
        batting_team="Blues",
        batter="Cy",
        non_striker="Di",
        bowler="Bo",
    ),
]
EXPECTED = {
    "batting_scorecards": [
        (1, 1, "Ash", 1, 0, 6, 0, 0, True, "bowled", "Cy", None),
        (1, 1, "Bo", 2, 6, 1, 0, 1, True, "run out", "Cy", None),
        (1, 1, "Ed", 3, 0, 1, 0, 0, True, "Caught", "Cy", "Di"),
        (1, 1, "Flo", 4, 0, 1, 0, 0, True, "lbw", "Cy", None),
        (1, 1, "Gil", 5, 1, 1, 0, 0, False, None, None, None),
        (1, 2, "Cy", 1, 4, 1, 1, 0, False, None, None, None),
        (1, 2, "Di", 2, 0, 0, 0, 0, False, None, None, None),
    ],
    "bowling_figures": [
        (1, 1, "Cy", 9, 2, 3, 8, 1),
        (1, 1, "Di", 1, 6, 0, 0, 0),
        (1, 2, "Bo", 1, 4, 0, 0, 0),
    ],
    "hat_tricks": [(1, "Cy", 1, 0, 6, 3)],
    "partnerships": [
        (1, 1, 1, "Ash", "Bo", 1, 6, True, 0, 1),
        (1, 1, 2, "Bo", "Ed", 6, 2, True, 2, 7),
        (1, 1, 3, "Flo", "Bo", 1, 2, True, 2, 8),
        (1, 1, 4, "Gil", "Bo", 1, 1, True, 2, 9),
        (1, 2, 1, "Cy", "Di", 4, 1, False, 0, 4),
    ],
    "over_progression": [
        (1, 1, 0, 1, 1, 1, 1, 6, None, None),
        (1, 1, 1, 6, 0, 7, 1, 7, None, None),
        (1, 1, 2, 2, 3, 9, 4, 10, None, None),
        (1, 2, 0, 4, 0, 4, 0, 1, 6, 36 / 119),
    ],
    "irregular_overs": [(1, 1, 1, 1, 0, 1, False)],
    "result_reconciliation": [(1, "Reds", 9, 4, "ok")],
    "overcounted_matches": [(1, 13, 12, 13, 4)],
    "fielding_leaderboard": [("Di", 2020, 1, 0, 0, 1, 1)],
    "bat_first_advantage": [("Oval", 1, 1, 100, 9, None)],
    "league_table": [
        ("Reds", 2020, 1, 1, 0, 0, 9, 10, 4, 1, 2, -18.6),
        ("Blues", 2020, 1, 0, 1, 0, 4, 1, 9, 10, 0, 18.6),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows_for_single_match(spark, tmp_path, name):
    feeds_dir = write_feeds(
        tmp_path, raw_matches=[match(win_by_runs=5)], raw_deliveries=BALLS
    )
    assert_same_rows(QUERIES[name](spark, feeds_dir), EXPECTED[name])


def test_milestones_order_matches_by_date_not_id(spark, feeds_of):
    feeds = feeds_of(
        raw_matches=[match(1, match_date=day(1)), match(2)],
        raw_deliveries=[*over(0, ball(1, 4), ball(1, 1), ball(1, 6)), ball(2, 495)],
    )
    milestones_df = QUERIES["career_milestones"](spark, feeds.folder)
    assert_same_rows(milestones_df, [("Ash", 500, 1, day(1), 1, 0, 2, 500, 3)])


def test_no_result_match_does_not_end_streak(spark, feeds_of):
    winners = ["Reds", None, "Reds", "Blues", "Reds"]
    matches = [
        match(n, match_date=day(n), winner=winner) for n, winner in enumerate(winners)
    ]
    streaks_df = QUERIES["team_result_streaks"](
        spark, feeds_of(raw_matches=matches).folder
    )
    assert_same_rows(
        streaks_df.filter("team_name = 'Reds'").drop("team_name"),
        [
            (1, "won", 2, day(0), day(2), False),
            (2, "lost", 1, day(3), day(3), False),
            (3, "won", 1, day(4), day(4), True),
        ],
    )


def test_player_history_skips_noop_updates_and_retirement_periods(spark, feeds_of):
    change_events = [(9, False), (0, False), (2, None), (5, False), (5, True)]
    updates = [
        {"player_name": "Ash", "valid_from": day(offset), "retired": retired}
        for offset, retired in change_events
    ]
    history_df = QUERIES["player_history"](
        spark, feeds_of(player_updates=updates).folder
    )
    versions_df = history_df.select("valid_from", "valid_to", "is_current")
    assert_same_rows(versions_df, [(day(0), day(5), False), (day(9), None, True)])


def test_handles_team_reverting_to_former_name(spark, feeds_of):
    feeds = feeds_of(
        raw_matches=[match(1), match(2, team1="Ambers", winner="Ambers")],
        team_updates=[
            {"team_name": "Reds", "former_name": "Ambers", "valid_from": day(2)},
            {"team_name": "Ambers", "former_name": "Reds", "valid_from": day(1)},
        ],
    )
    franchise = ("Ambers", 2, "Reds", 2)
    expected_lineage = [
        ("Ambers", *franchise),
        ("Reds", *franchise),
        ("Blues", "Blues", 1, None, 0),
    ]
    assert_same_rows(
        QUERIES["franchise_lineage"](spark, feeds.folder), expected_lineage
    )
    teams_df = QUERIES["merge_team_profiles"](spark, feeds.folder).select(
        "team_name", "valid_to"
    )
    assert_same_rows(teams_df, [("Ambers", day(2)), ("Reds", None), ("Blues", None)])
