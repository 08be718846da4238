"""CLI tests using two synthetic CSV files with hand-calculated expected results."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from creaseline.cli import main
from creaseline.plans.reports.dashboard import DashboardExport
from tests.compare import assert_same_rows, rows_of
from tests.made_up import DAY, ball, match

MATCHES = """\
id,season,city,date,venue,team1,team2,toss_winner,toss_decision,winner,win_by_runs,player_of_match
1,2007/08,Northam,2008-04-19,"North Oval, East End",Reds,Blues,Reds,bat,Reds,9,Ash
2,2009,NA,2009-04-20,South Field,Blues,Reds,Reds,field,NA,,NA
"""
DELIVERIES = """\
match_id,inning,over,ball,batting_team,bowling_team,batter,non_striker,bowler,\
batsman_runs,extra_runs,total_runs,wides,noballs,byes,legbyes,\
is_wicket,dismissal_kind,player_dismissed,fielder
1,1,0,1,Reds,Blues,Ash,Bo,Cy,4,0,4,0,0,0,0,0,NA,NA,NA
1,1,5,1,Reds,Blues,Ash,Bo,Cy,0,1,1,1,0,0,0,0,NA,NA,NA
1,1,6,1,Reds,Blues,Ash,Bo,Cy,6,1,7,0,1,0,0,0,NA,NA,NA
1,1,14,1,Reds,Blues,Ash,Bo,Cy,0,2,2,0,0,0,2,0,NA,NA,NA
1,1,15,1,Reds,Blues,Ash,Bo,Cy,1,0,1,0,0,0,0,1,run out,Bo,Sub
1,2,0,1,Blues,Reds,Cy,Di,Bo,6,0,6,0,0,0,0,0,NA,NA,NA
1,2,0,2,Blues,Reds,Cy,Di,Bo,0,0,0,0,0,0,0,1,bowled,Cy,NA
2,1,0,1,Blues,Reds,Di,Cy,Bo,2,0,2,,,,,0,,,
99,1,0,1,Reds,Blues,Ash,Bo,Cy,4,0,4,0,0,0,0,0,NA,NA,NA
"""
EXPECTED_AUDIT = [
    ("dim_date", None, 2, None),
    ("dim_venue", None, 2, None),
    ("dim_team", None, 2, None),
    ("dim_player", None, 4, None),
    ("dim_match", 2, 2, 0),
    ("fact_deliveries", 9, 8, 1),
    ("fact_match_innings", None, 3, None),
]
EXPECTED_REPORTS = {
    "batting_leaderboard": [
        ("Ash", 2007, 1, 11, 11.0, 220.0, 1, 1, 1),
        ("Cy", 2007, 1, 6, 6.0, 300.0, 1, 0, 2),
        ("Di", 2009, 1, 2, None, 200.0, 0, 0, 1),
    ],
    "top_bowlers --season 2007": [
        ("Bo", 2007, 1, 1, 18.0, 2.0, 1),
        ("Cy", 2007, 1, 1, 14.0, 3.0, 1),
    ],
    "team_performance": [("Reds", 2007, 1, 1, 0, 100.0), ("Blues", 2007, 1, 0, 1, 0.0)],
    "head_to_head": [("Reds", "Blues", 1, 1, 0, 0), ("Blues", "Reds", 1, 0, 0, 1)],
    "player_batting_card --pattern ash": [(2007, 1, 11, 6, 2.2, 1, 1, 220.0)],
    "player_bowling_card --pattern c%": [(2007, 1, 3, 7, 1, 14.0, 3.0)],
    "player_bowling_card --pattern nobody": [],
    "match_header --match-id 2": [],
    "match_innings_summary --match-id 1": [
        (1, 1, "Reds", 15, 1, 0.8, 18.0, 5, 9, 1),
        (1, 2, "Blues", 6, 1, 0.3, 18.0, 6, None, None),
    ],
}
EXPECTED_SQL_RESULTS = {
    "FROM vw_head_to_head": EXPECTED_REPORTS["head_to_head"],
    "FROM player_batting_card('a_h')": EXPECTED_REPORTS[
        "player_batting_card --pattern ash"
    ],
    "FROM player_bowling_card('bo', 2009)": [(2009, 1, 1, 2, 0, 12.0, None)],
    "FROM match_innings_summary(1)": EXPECTED_REPORTS[
        "match_innings_summary --match-id 1"
    ],
    "SELECT city, winner, player_of_match FROM match_header(1)": [
        ("Northam", "Reds", "Ash")
    ],
    "SELECT match_id, reason FROM rejected_deliveries": [(99, "unknown_match")],
    """SELECT player_name, fielder, fielder_key
    FROM fact_deliveries JOIN dim_player ON player_key = player_dismissed_key""": [
        ("Bo", "Sub", None),
        ("Cy", None, None),
    ],
}


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    """Return a helper that runs a CLI command and reads back its output rows."""

    def run_command(*args) -> list[tuple]:
        output_dir = tmp_path_factory.mktemp("output") / "rows"
        main([*map(str, args), "--output", str(output_dir)])
        return rows_of(pq.read_table(output_dir))

    return run_command


@pytest.fixture(scope="module")
def files(tmp_path_factory) -> tuple[Path, Path]:
    input_dir = tmp_path_factory.mktemp("sent")
    (input_dir / "matches.csv").write_text(MATCHES)
    (input_dir / "balls.csv").write_text(DELIVERIES)
    return input_dir / "matches.csv", input_dir / "balls.csv"


@pytest.fixture(scope="module")
def root(output, files, tmp_path_factory) -> str:
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    assert_same_rows(output("load-csv", warehouse_dir, *files), EXPECTED_AUDIT)
    return str(warehouse_dir)


@pytest.mark.parametrize("arguments", EXPECTED_REPORTS)
def test_reports(output, root, arguments):
    assert_same_rows(
        output("report", root, *arguments.split()), EXPECTED_REPORTS[arguments]
    )


@pytest.mark.parametrize(
    "statement", EXPECTED_SQL_RESULTS, ids=range(len(EXPECTED_SQL_RESULTS))
)
def test_sql(output, root, statement):
    assert_same_rows(output("sql", root, statement), EXPECTED_SQL_RESULTS[statement])


def test_reload_compact_and_refresh_preserve_data(output, root, files, capsys):
    assert_same_rows(output("load-csv", root, *files), EXPECTED_AUDIT)
    main(["compact", root])
    assert f"{root}/fact_deliveries/commit=1" in capsys.readouterr().out
    main(["refresh-innings", root])
    assert output("check", root) == [(2007, 1, 7, 21, 2, 21), (2009, 1, 1, 2, 1, 2)]


def test_reports_reflect_streamed_deliveries_and_retirements(
    output, files, feeds_of, tmp_path
):
    root = str(tmp_path / "warehouse")
    output("load-csv", root, *files)
    retirement = {"player_name": "Ash", "valid_from": DAY, "retired": True}
    feeds = feeds_of(
        raw_deliveries=[ball(2, 4, batter="Ed")], player_updates=[retirement]
    )
    feeds.deliveries.write.parquet(str(tmp_path / "landing"))
    main(["ingest", root, str(tmp_path / "landing"), str(tmp_path / "progress")])
    main(["merge-registries", root, feeds.folder])
    assert [row[0] for row in output("report", root, "top_batters")] == [
        "Ed",
        "Di",
        "Cy",
    ]
    assert output("check", root) == [(2007, 1, 7, 21, 2, 21), (2009, 1, 2, 6, 2, 6)]


def test_dashboard_export_preserves_null_fields(spark, root, tmp_path):
    main(["export-dashboard", root, str(tmp_path)])
    export_dir = Path(DashboardExport(spark, str(tmp_path)).folder("top_batters", 2009))
    (record,) = [json.loads(file.read_text()) for file in export_dir.glob("*.json")]
    assert (record["player_name"], record["average"], record["position"]) == (
        "Di",
        None,
        1,
    )


def test_restate_moves_amended_match_to_new_season(output, feeds_of, tmp_path):
    feeds = feeds_of(
        raw_matches=[match(), match(season="2021")], raw_deliveries=[ball(runs=4)]
    )
    for command in ("load-feeds", "restate"):
        main([command, str(tmp_path), feeds.folder])
    assert output("check", str(tmp_path)) == [(2021, 1, 1, 4, 1, 4)]


def test_run_command_executes_job_on_feeds(output, awkward_dir):
    assert output("run", awkward_dir, "season_list") == [
        (None,),
        (2024,),
        (2023,),
        (2022,),
    ]


def test_csv_output_preserves_quotes_and_whitespace(feeds_of, tmp_path):
    teams = ['The "A", B', " Blues "]
    feeds = feeds_of(raw_matches=[match(team1=teams[0], team2=teams[1])])
    main(
        [
            "run",
            feeds.folder,
            "head_to_head",
            "--output",
            f"{tmp_path}/rows",
            "--format",
            "csv",
        ]
    )
    (file,) = tmp_path.glob("rows/*.csv")
    (record,) = csv.DictReader(file.read_text().splitlines())
    assert [record["team_a"], record["team_b"]] == teams


def test_missing_input_fails_before_writing(output, files, tmp_path):
    with pytest.raises(SystemExit, match="No CSV input"):
        output("load-csv", tmp_path / "warehouse", files[0], tmp_path / "absent.csv")
    assert not list(tmp_path.iterdir())


def test_invalid_arguments_exit_with_descriptive_errors(output, root, tmp_path):
    with pytest.raises(SystemExit, match="No warehouse"):
        output("report", tmp_path, "top_batters")
    with pytest.raises(SystemExit, match="nowhere"):
        output("sql", root, "FROM nowhere")
    with pytest.raises(SystemExit, match="pattern"):
        output("report", root, "player_batting_card")
    with pytest.raises(SystemExit, match="season"):
        output("report", root, "head_to_head", "--season", 2009)
