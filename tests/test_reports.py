"""Tests for report edge cases: thresholds, ties, labels and sort order."""

from datetime import timedelta

import pytest

from creaseline.plans.reports import batting, bowling, form, teams, venues
from creaseline.plans.reports.dashboard import DashboardExport
from tests.compare import assert_same_rows, rows_of
from tests.made_up import DAY, ball, match

COLD, STEADY, HOT = form.FORM_LABELS


def make_daily_matches(count: int) -> list[dict]:
    return [
        match(match_id, match_date=DAY + timedelta(days=match_id))
        for match_id in range(count)
    ]


def make_venue_matches(**match_counts: int) -> list[dict]:
    venue_names = [venue for venue, count in match_counts.items() for _ in range(count)]
    return [match(match_id, venue=venue) for match_id, venue in enumerate(venue_names)]


def test_top_batters_includes_ties_at_cutoff(book_of):
    scores = [*range(100, 114), 50, 50, 49]
    book = book_of(
        [match()], [ball(runs=runs, batter=f"P{n}") for n, runs in enumerate(scores)]
    )
    ranks = [
        rank for (rank,) in rows_of(batting.top_batters(book).select("season_rank"))
    ]
    assert ranks == [*range(1, 16), 15]


def test_career_runs_include_unranked_seasons_and_add_null_season_last(book_of):
    seasons = ["2009", "2009/10", "2010", "2011", "TBC"]
    book = book_of(
        [match(match_id, season=season) for match_id, season in enumerate(seasons)],
        [
            *(ball(match_id, 10**match_id) for match_id in range(5)),
            ball(2, 101, batter="Bo"),
        ],
    )
    leaders_df = batting.batting_career_progression(book, top=1)
    assert rows_of(
        leaders_df.select("season", "player_name", "career_runs_to_date")
    ) == [
        (None, "Ash", 11111),
        (2011, "Ash", 1111),
        (2010, "Bo", 101),
        (2009, "Ash", 11),
    ]


def test_phase_economy_requires_120_legal_balls(book_of):
    below_threshold = [ball(bowler="Di")] * 119 + [
        ball(bowler="Di", wides=1),
        ball(bowler="Di", noballs=1),
    ]
    book = book_of([match()], [ball(runs=1)] * 120 + below_threshold)
    assert rows_of(bowling.bowling_phase_economy(book)) == [
        ("Cy", 2020, 1, 0, 6, 6, None, None)
    ]


def test_hot_and_cold_labels_require_deviation_above_20_percent(book_of):
    careers = {
        "at 1.2": (0, 12),
        "over": (0, 0, 12),
        "at 0.8": (20, 8),
        "under": (21, 8),
    }
    balls = [
        ball(match_id, runs, batter=name)
        for name, (*earlier_runs, recent_runs) in careers.items()
        for match_id, runs in enumerate([*earlier_runs, *[recent_runs] * 5])
    ]
    form_df = form.player_form_index(
        book_of(make_daily_matches(7), [*balls, ball(0, 50, batter="new")])
    )
    assert rows_of(form_df.select("player_name", "form_delta", "form_status")) == [
        ("over", 3.43, HOT),
        ("at 1.2", 2.0, STEADY),
        ("new", 0.0, STEADY),
        ("at 0.8", -2.0, STEADY),
        ("under", -2.17, COLD),
    ]


def test_higher_match_id_is_more_recent_when_dates_tie(book_of):
    book = book_of([match(n) for n in range(6)], [ball(n, 10 * n) for n in range(6)])
    assert rows_of(form.season_player_form(book)) == [("Ash", 30, 25, 5)]


def test_season_form_filters_by_season_and_requires_mean_above_five(book_of):
    book = book_of(
        [match(1), match(2, season="2021")],
        [ball(1, 6), ball(2, 90), ball(1, 5, batter="Bo")],
    )
    assert rows_of(form.season_player_form(book, 2020)) == [("Ash", 6, 6, 0)]


def test_pitch_labels_use_first_innings_mean_rounded_to_one_decimal(book_of):
    totals = {"a": 1449, "b": 1450, "c": 1750, "d": 1751}
    matches = make_venue_matches(**dict.fromkeys([*totals, "e"], 10))
    balls = [ball(match_id, inning=1 if match_id < 40 else 2) for match_id in range(50)]
    balls += [
        ball(10 * venue_index, total)
        for venue_index, total in enumerate(totals.values())
    ]
    report_df = venues.venue_pitch_report(book_of(matches, balls))
    assert rows_of(report_df.select("avg_1st_innings", "pitch_type_label")) == [
        (None, "Balanced"),
        (175.1, "Batting Paradise"),
        (175.0, "Balanced"),
        (145.0, "Balanced"),
        (144.9, "Bowling Friendly"),
    ]


@pytest.mark.parametrize(
    ("report", "needed"),
    [
        (venues.toss_impact_by_venue, 10),
        (venues.venue_pitch_report, 5),
        (venues.toss_analysis, 3),
        (venues.venue_scoring, 2),
    ],
)
def test_venue_reports_require_minimum_match_count(book_of, report, needed):
    matches = make_venue_matches(busy=needed, quiet=needed - 1)
    book = book_of(
        matches, [ball(row["match_id"], inning=n) for row in matches for n in (1, 2)]
    )
    assert rows_of(report(book).select("venue_name")) == [("busy",)]


def test_venue_with_multiple_cities_does_not_duplicate_matches(book_of):
    matches = [match(1, city="Northam"), match(2, city=None), match(None, city="Aston")]
    book = book_of(matches, [ball(1, 4), ball(2, 6), ball(2, 20, inning=3)])
    assert rows_of(venues.venue_scoring(book)) == [("Oval", "Aston", 2, 10, 60, 10)]


def test_standings_sort_by_season_descending_with_nulls_first(book_of):
    book = book_of(
        [match(1), match(2, season="2021", winner="Blues"), match(3, season=None)]
    )
    assert rows_of(teams.team_performance(book).select("season", "team_name")) == [
        (None, "Reds"),
        (None, "Blues"),
        (2021, "Blues"),
        (2021, "Reds"),
        (2020, "Reds"),
        (2020, "Blues"),
    ]


def test_dashboard_export_overwrites_previous_export(spark, book_of, tmp_path):
    export = DashboardExport(spark, str(tmp_path))
    export.write(book_of([match()], [ball()]))
    export.write(book_of([match(season="2021", team2="Reds")]))
    expected = [("team_standings", season, 1, "Reds", 100) for season in (None, 2021)]
    assert_same_rows(export.chart_points(), expected)
