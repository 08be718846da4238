"""Tests for the iterative ratings, compared with row-by-row Python reference implementations."""

from collections import Counter

import pytest

from creaseline.operators import partitioning
from creaseline.plans.networks import queries
from tests.compare import rows_of, select


def assert_close(result_df, expected: dict[str, tuple]) -> None:
    rows = rows_of(result_df)
    assert len(rows) == len(expected) > 5
    for name, *values in rows:
        assert values == [
            value and pytest.approx(value, rel=1e-9) for value in expected[name]
        ]


@pytest.mark.parametrize(
    ("feeds", "broadcast_bytes"), [("awkward_dir", 0), ("sample_dir", 10**6)]
)
def test_dismissal_pagerank(spark, request, monkeypatch, feeds, broadcast_bytes):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", broadcast_bytes)
    data_dir = request.getfixturevalue(feeds)
    dismissals_sql = (
        "SELECT player_dismissed AS out, bowler FROM latest_balls WHERE out <> bowler"
    )
    edges = select(data_dir, dismissals_sql)
    dismissals, wickets = (Counter(names) for names in zip(*edges))
    players = dismissals.keys() | wickets.keys()
    scores = dict.fromkeys(players, 1 / len(players))
    for _ in range(20):
        dangling_share = sum(
            scores[name] for name in players if not dismissals[name]
        ) / len(players)
        contributions = dict.fromkeys(players, dangling_share)
        for batter, bowler in edges:
            contributions[bowler] += scores[batter] / dismissals[batter]
        scores = {
            name: 0.15 / len(players) + 0.85 * contributions[name] for name in players
        }
    expected = {
        name: (wickets[name], dismissals[name], scores[name]) for name in players
    }
    assert_close(queries.dismissal_pagerank(spark, data_dir), expected)


def test_team_strength_ratings(spark, awkward_dir):
    matches = select(awkward_dir, "SELECT team1, team2, winner FROM contested_matches")
    match_counts = Counter(team for *teams, _ in matches for team in teams)
    wins = Counter(winner for *_, winner in matches)
    strengths = dict.fromkeys(match_counts, 1.0)
    for _ in range(20):
        denominators = {
            team: 2 / (strength + 1) for team, strength in strengths.items()
        }
        for *teams, _ in matches:
            for team in teams:
                denominators[team] += 1 / sum(strengths[side] for side in teams)
        strengths = {
            team: (wins[team] + 1) / denominators[team] for team in match_counts
        }
    expected = {
        team: (match_counts[team], wins[team], strengths[team]) for team in match_counts
    }
    assert_close(queries.team_strength_ratings(spark, awkward_dir), expected)


def test_adjusted_player_ratings(spark, awkward_dir):
    balls = select(awkward_dir, "SELECT batter, bowler, batsman_runs FROM loaded_balls")
    balls_faced = Counter(ball[0] for ball in balls)
    balls_bowled = Counter(ball[1] for ball in balls)
    mean_runs = sum(runs for *_, runs in balls) / len(balls)
    bowler_effects = Counter()
    for _ in range(10):
        batter_effects = Counter()
        for batter, bowler, runs in balls:
            batter_effects[batter] += (runs - mean_runs - bowler_effects[bowler]) / (
                balls_faced[batter] + 50
            )
        bowler_effects = Counter()
        for batter, bowler, runs in balls:
            bowler_effects[bowler] += (runs - mean_runs - batter_effects[batter]) / (
                balls_bowled[bowler] + 50
            )
    expected = {
        name: (
            balls_faced[name],
            balls_bowled[name],
            100 * (mean_runs + batter_effects[name]) if balls_faced[name] else None,
            6 * (mean_runs + bowler_effects[name]) if balls_bowled[name] else None,
        )
        for name in balls_faced | balls_bowled
    }
    assert_close(queries.adjusted_player_ratings(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.dismissal_pagerank,
        queries.team_strength_ratings,
        queries.adjusted_player_ratings,
    ],
)
def test_empty_input_returns_no_ratings(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
