"""Test that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from creaseline.plans.estimates import queries, sampling, sketches
from creaseline.plans.scorebook import FeedScorebook
from creaseline.plans.staging import first_match_rows
from tests.compare import assert_same_rows, rows_of, select

DISTINCT_COUNTS_SQL = """
    SELECT grouping(season) = 1, season, count(*),
        count(DISTINCT batter), count(DISTINCT bowler), count(DISTINCT (batter, bowler))
    FROM loaded_balls GROUP BY ROLLUP (season)
"""


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_distinct_counts(result, data_dir: str) -> None:
    exact = {row[:3]: row[3:] for row in select(data_dir, DISTINCT_COUNTS_SQL)}
    estimated = {row[:3]: row[3:] for row in rows_of(result)}
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimated[group] == pytest.approx(counts, rel=0.03, abs=1)


def test_distinct_counts(spark, data_dir):
    assert_distinct_counts(queries.approx_distinct_matchups(spark, data_dir), data_dir)


def test_batch_sketches_merge_idempotently(spark, awkward, tmp_path):
    season_sketches = sketches.SeasonSketches(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        batch = awkward.deliveries.filter(f"entry_no % 2 = {batch_id}")
        season_sketches.add(
            FeedScorebook(awkward.matches, batch), label=f"half{batch_id}"
        )
    assert_distinct_counts(season_sketches.estimates(), awkward.folder)


def test_score_quantiles(spark, data_dir):
    totals = defaultdict(list)
    for venue, total in select(
        data_dir,
        """SELECT venue_name, sum(total_runs)
        FROM latest_balls JOIN first_match_rows USING (match_id)
        WHERE inning = 1 AND venue_name IS NOT NULL GROUP BY venue_name, match_id""",
    ):
        totals[venue].append(total)
        totals[None].append(total)
    rows = rows_of(queries.approx_score_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        [(venue, len(scores)) for venue, scores in totals.items()],
    )
    for venue, innings, *estimates in rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            num_below = sum(total < estimate for total in totals[venue])
            assert estimate in totals[venue]
            assert num_below <= (quantile + 0.002) * innings + 1
            assert (
                num_below + totals[venue].count(estimate)
                >= (quantile - 0.002) * innings - 1
            )


def assert_heavy_hitters(result, exact: dict[str, int]) -> None:
    total, rows = sum(exact.values()), rows_of(result)
    assert {row[0] for row in rows} >= {
        name for name in exact if exact[name] >= 0.002 * total
    }
    for name, estimate, num_deliveries in rows:
        assert num_deliveries == total
        assert exact[name] >= 0.001 * total >= abs(estimate - exact[name])


def test_frequent_batters(spark, data_dir):
    exact = select(
        data_dir, "SELECT batter, count(*) FROM entries WHERE batter NOTNULL GROUP BY 1"
    )
    assert_heavy_hitters(queries.approx_busiest_batters(spark, data_dir), dict(exact))


def test_frequent_batters_when_cardinality_exceeds_sketch_capacity(spark):
    batter_expr = "STRING(if(id % 4 = 0, -BIGINT(sqrt(id % 10007)), id)) AS batter"
    feed = spark.range(400_000).selectExpr(batter_expr)
    assert_heavy_hitters(
        sketches.find_frequent_batters(feed),
        dict(rows_of(feed.groupBy("batter").count())),
    )


def test_stratified_sample_takes_ten_percent_of_matches_per_season(spark, data_dir):
    matches = select(
        data_dir,
        """SELECT match_id, season, count(entry_no), COALESCE(sum(total_runs), 0)::BIGINT
        FROM first_match_rows LEFT JOIN entries USING (match_id) GROUP BY ALL""",
    )
    stratum_sizes = Counter(season for _, season, *_ in matches)
    quotas = {season: math.ceil(size / 10) for season, size in stratum_sizes.items()}
    sample = queries.stratified_match_sample(spark, data_dir)
    assert set(rows_of(sample.drop("weight"))) <= set(matches)
    weights = [
        (season, stratum_sizes[season] / quota, quota)
        for season, quota in quotas.items()
    ]
    assert_same_rows(sample.distinct().groupBy("season", "weight").count(), weights)
    if len(matches) >= 3000:
        estimate = sample.selectExpr("sum(weight * total_runs)").first()[0]
        assert estimate == pytest.approx(sum(row[3] for row in matches), rel=0.05)


def test_sample_depends_on_seed_not_row_order(awkward):
    matches = first_match_rows(awkward.matches)
    sample = rows_of(sampling.sample_matches(matches))
    assert_same_rows(sampling.sample_matches(matches.repartition(5)), sample)
    assert set(rows_of(sampling.sample_matches(matches, seed=1))) != set(sample)
