"""Data quality and statistics tests on three synthetic matches, with hand-computed results."""

from datetime import date, timedelta

import pytest

from creaseline.catalog import all_queries
from tests.compare import assert_same_rows, rows_of
from tests.made_up import DAY, ball, match, write_feeds

QUERIES = all_queries()


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def make_match_dates(match_day: int, arrived: int) -> dict:
    return {"match_date": day(match_day), "load_date": day(arrived)}


MATCHES = [
    match(1, player_of_match="Ash"),
    match(
        2,
        team1="Blues",
        team2="Reds",
        winner="Blues",
        player_of_match="Ash",
        venue="Park",
    )
    | make_match_dates(10, arrived=12),
    match(3, season="2022/23", player_of_match="Sub", toss_winner="Redz")
    | make_match_dates(800, arrived=800),
    match(1, winner="Blues", venue="oval.", team2="Bluez"),
    match(None, match_date=None, toss_decision="field first"),
]
BALLS = [
    ball(1, 4),
    ball(1, 0, over_num=6, player_dismissed="Ash", fielder="Sub"),
    ball(
        1, 1, over_num=15, batter="Bo", bowler="Di", total_runs=2, extra_runs=1, wides=1
    ),
    ball(2, 6, load_date=day(11)),
    ball(3, 1, total_runs=3, bowler="Di", load_date=day(820)),
    ball(9, bowler=""),
]
PLAYERS = [
    {
        "player_name": "Ash",
        "valid_from": day(11),
        "batting_style": "Left",
        "country": "New",
    },
    {
        "player_name": "Ash",
        "valid_from": DAY,
        "batting_style": "Right",
        "country": "Old",
    },
    {"player_name": "Cy", "valid_from": day(10), "bowling_style": "Spin"},
    {"player_name": "Bo", "valid_from": DAY, "retired": True},
]
TEAMS = [
    {"team_name": "Reds", "valid_from": DAY, "home_ground": "Oval"},
    {"team_name": "Reds", "valid_from": day(800), "home_ground": "Park"},
    {"team_name": "Blues", "valid_from": day(5), "home_ground": "Park"},
]
HEADER = (
    "match_id,date,venue,city,team1,Team2,season,toss_winner,toss_decision,winner,win_by_runs,"
    "win_by_wickets\r\n"
)

# For queries with large results, compare only the rows that match these filters.
RESULT_FILTERS = {
    "constraint_violations": "violations > 0",
    "scoring_cube": "rolled_up IN (3, 4, 7)",
}
EXPECTED = {
    "csv_header_audit": [
        ("matches", 1, "team2", "missing"),
        ("matches", 1, "player_of_match", "defaulted"),
        ("matches", 1, "Team2", "ignored"),
    ],
    "constraint_violations": [
        ("raw_matches", "match_id", "not_null", 1),
        ("raw_matches", "match_date", "not_null", 1),
        ("raw_matches", "match_id", "unique", 1),
        ("raw_matches", "toss_decision", "length", 1),
        ("raw_deliveries", "bowler", "not_null", 1),
        ("raw_deliveries", "match_id", "foreign_key", 1),
    ],
    "unresolved_names": [
        ("toss_winner", "Redz", 1, 1),
        ("player_of_match", "Sub", 1, 1),
        ("fielder", "Sub", 1, 1),
    ],
    "scoring_anomalies": [
        (1, 1, 15, 1, 3, "bat_runs_off_a_wide"),
        (3, 1, 0, 1, 5, "total_is_not_the_sum"),
    ],
    "arrival_lag": [(2020, 4, 0, 1, 0, 0.97, 1), (2022, 1, 1, 0, 20, 20, 20)],
    "quarantine_matches": [
        (4, 1, DAY, "Blues", DAY, "repeated_match_id"),
        (5, None, None, "Reds", DAY, "no_match_id"),
    ],
    "current_player_leaderboard": [
        ("Ash", 2020, "New", 2, 10, 1),
        ("Ash", 2022, "New", 1, 1, 1),
    ],
    "expected_runs_table": [(0, 0, 4, 3.75, 4.5), (6, 0, 1, 2, 2), (15, 1, 1, 2, 2)],
    "career_records": [
        ("Ash", 3, DAY, day(800), 4, 11, 6, 275, 0, 0, None),
        ("Bo", 1, DAY, DAY, 1, 1, 1, 100, 0, 0, None),
        ("Cy", 2, DAY, day(10), 0, 0, None, None, 3, 1, 20),
        ("Di", 2, DAY, day(800), 0, 0, None, None, 1, 0, 18),
    ],
    "batter_bowler_matchups": [
        ("Ash", "Cy", 2, 3, 10, 1, 333.33, 1),
        ("Ash", "Di", 1, 1, 1, 0, 100, 2),
        ("Bo", "Di", 1, 1, 1, 0, 100, 1),
    ],
    "style_matchups_as_of": [
        ("Right", None, "Powerplay", 1, 4, 0, 400),
        ("Right", None, "Middle", 1, 0, 1, 0),
        (None, None, "Death", 1, 1, 0, 100),
        ("Right", "Spin", "Powerplay", 1, 6, 0, 600),
        ("Left", None, "Powerplay", 1, 1, 0, 100),
    ],
    "scoring_cube": [
        (7, None, None, None, 3, 5, 1, 15, 18),
        (3, 2020, None, None, 2, 4, 1, 12, 18),
        (3, 2022, None, None, 1, 1, 0, 3, 18),
        (4, None, "Oval", "Powerplay", 2, 2, 0, 7, 21),
        (4, None, "Oval", "Middle", 1, 1, 1, 0, 0),
        (4, None, "Oval", "Death", 1, 1, 0, 2, 12),
        (4, None, "Park", "Powerplay", 1, 1, 0, 6, 36),
    ],
    "team_season_trend": [
        ("Reds", 2020, 2, 1, 50, None, None, 50),
        ("Reds", 2022, 1, 1, 100, 2020, 50, 66.7),
        ("Blues", 2020, 2, 1, 50, None, None, 50),
        ("Blues", 2022, 1, 0, 0, 2020, -50, 33.3),
    ],
    "home_advantage": [
        ("Reds", "home", 1, 1, 100),
        ("Reds", "elsewhere", 2, 1, 50),
        ("Blues", "unknown", 1, 0, 0),
        ("Blues", "home", 1, 1, 100),
        ("Blues", "elsewhere", 1, 0, 0),
    ],
    "team_rivalries": [("Blues", "Reds", 3, 1, 2, 0, DAY, day(800), "Reds")],
    "award_leaderboard": [("Ash", 2020, 2, 1), ("Sub", 2022, 1, 1)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("worked"),
        raw_matches=MATCHES,
        raw_deliveries=BALLS,
        player_updates=PLAYERS,
        team_updates=TEAMS,
        match_files=[{"file_name": "matches.csv", "csv_text": HEADER}],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir).filter(RESULT_FILTERS.get(name, "true")),
        EXPECTED[name],
    )


def test_detects_team_and_venue_spelling_variants(spark, data_dir):
    pairs = [
        row[:3] for row in rows_of(QUERIES["team_and_venue_variants"](spark, data_dir))
    ]
    assert_same_rows(pairs, [("team", "Blues", "Bluez"), ("venue", "Oval", "oval.")])


def test_rolling_form_uses_last_five_matches(spark, feeds_of):
    """Match IDs decrease as dates increase, except for the last two matches, which share a date."""
    match_scores = [(9, 0, 30), (8, 1, 0), (7, 2, 1), (6, 3, 2), (1, 4, 3), (2, 4, 5)]
    feeds = feeds_of(
        raw_matches=[
            match(match_id, match_date=day(offset))
            for match_id, offset, _ in match_scores
        ],
        raw_deliveries=[ball(match_id, runs) for match_id, _, runs in match_scores],
    )
    form_df = QUERIES["rolling_player_form"](spark, feeds.folder).filter(
        "match_no IN (1, 3, 6)"
    )
    expected = [
        ("Ash", 9, DAY, 1, 30, None, 30, 30, 0),
        ("Ash", 7, day(2), 3, 1, 0, 10.33, 10.33, 0),
        ("Ash", 2, day(4), 6, 5, 3, 2.2, 6.83, -4.63),
    ]
    assert_same_rows(form_df, expected)
