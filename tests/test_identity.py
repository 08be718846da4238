"""Test player identity resolution on a synthetic league with known ground truth."""

from collections import defaultdict
from datetime import date

import pytest

from creaseline.plans.quality.queries import player_identity_resolution
from tests.compare import assert_same_rows, rows_of, select
from tests.made_up import ball, match, write_feeds

# (true identity, recorded name, team, season, match count)
SPELLS = [
    ("misspelt", "AB Norvik", "Reds", 2020, 6),
    ("misspelt", "a.b. norvik", "Reds", 2020, 1),
    ("misspelt", "AB Norvic", "Reds", 2020, 1),
    ("lookalike at another club", "AB Norvis", "Greens", 2020, 1),
    ("lookalike born later", "AC Norvik", "Reds", 2020, 1),
    ("mover", "C Tolland", "Reds", 2020, 3),
    ("mover", "C Tolland", "Greens", 2021, 3),
    ("red namesake", "D Weir", "Reds", 2020, 3),
    ("green namesake", "D Weir", "Greens", 2020, 3),
    ("parent", "E Marsh", "Reds", 2015, 3),
    ("child", "E Marsh", "Greens", 2023, 3),
    *((f"guest {n}", "Guest Player", f"Club {n % 6}", 2020, 1) for n in range(8)),
]
REGISTRY = [
    {
        "player_name": "AB Norvik",
        "valid_from": date(2019, 1, 1),
        "dob": date(1990, 1, 1),
    },
    {
        "player_name": "AC Norvik",
        "valid_from": date(2019, 1, 1),
        "dob": date(1995, 1, 1),
    },
    {"player_name": "E Marsh", "valid_from": date(2015, 1, 1), "dob": date(1980, 1, 1)},
    {"player_name": "E Marsh", "valid_from": date(2023, 1, 1), "dob": date(2003, 1, 1)},
]


def collect_groups(pairs) -> list[list[int]]:
    groups = defaultdict(list)
    for person, match_id in sorted(pairs):
        groups[person].append(match_id)
    return sorted(groups.values())


def test_resolved_identities_match_ground_truth(spark, tmp_path):
    appearances = list(
        enumerate(stint for *stint, count in SPELLS for _ in range(count))
    )
    matches = [
        match(match_id, season=str(season), match_date=date(season, 5, 1))
        for match_id, (*_, season) in appearances
    ]
    deliveries = [
        ball(match_id, batter=name, batting_team=team, non_striker=None, bowler=None)
        for match_id, (_, name, team, _) in appearances
    ]
    data_dir = write_feeds(
        tmp_path,
        raw_matches=matches,
        raw_deliveries=deliveries,
        player_updates=REGISTRY,
    )
    resolved = player_identity_resolution(spark, data_dir)

    expected = [(person, match_id) for match_id, (person, *_) in appearances]
    assert collect_groups(
        rows_of(resolved.select("person_id", "match_id"))
    ) == collect_groups(expected)
    shared_names = (
        resolved.filter("name_kind != 'sole'")
        .select("person_name", "name_kind")
        .distinct()
    )
    name_kinds = [
        ("D Weir", "namesakes"),
        ("E Marsh", "namesakes"),
        ("Guest Player", "stand_in"),
    ]
    assert_same_rows(shared_names, name_kinds)


def test_data_entry_errors_in_long_career_do_not_split_identity(spark, tmp_path):
    matches = [match(match_id) for match_id in range(60)]
    deliveries = [
        ball(
            n,
            batter=name,
            non_striker=None if n % 10 else name,
            batting_team=team,
            bowler=None,
        )
        for n in range(60)
        for name, team in (
            ("F Long", "Reds" + "." * max(n - 53, 0)),
            ("Anyone", f"Club {n % 4}"),
        )
    ]
    data_dir = write_feeds(tmp_path, raw_matches=matches, raw_deliveries=deliveries)
    resolved = (
        player_identity_resolution(spark, data_dir)
        .select("person_name", "person_id")
        .distinct()
    )
    assert_same_rows(
        resolved.groupBy("person_name").count(), [("F Long", 1), ("Anyone", 60)]
    )


@pytest.mark.parametrize("feeds", ["awkward_dir", "sample_dir"])
def test_each_appearance_resolves_to_exactly_one_identity(spark, request, feeds):
    data_dir = request.getfixturevalue(feeds)
    resolved = player_identity_resolution(spark, data_dir)
    rows = rows_of(resolved.select("match_id", "player_name", "team_name", "person_id"))
    appearances = select(
        data_dir, "SELECT match_id, unnest([batter, non_striker, bowler]) FROM entries"
    )
    assert {row[:2] for row in rows} == {
        pair for pair in appearances if None not in pair
    }
    assert len({row[:3] for row in rows if row[3] is not None}) == len(rows)
