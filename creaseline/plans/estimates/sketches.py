"""Approximate counts and quantiles using sketches, which are built per task and cheap to merge."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.functions.columns import aliased_columns, sum_columns
from creaseline.plans.scorebook import Scorebook
from creaseline.sources.tables import StoredTable

# 2 ** 14 HyperLogLog registers: about 8 kB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_EXPRESSIONS = {
    "batters": "batter",
    "bowlers": "bowler",
    "matchups": "xxhash64(batter, bowler)",
}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


class SeasonSketches:
    """Persisted HyperLogLog sketches of each season's batters, bowlers and batter-bowler pairs."""

    def __init__(self, spark: SparkSession, path: str):
        sketch_ddl = ", ".join(f"{name} BINARY" for name in SKETCH_EXPRESSIONS)
        self._table = StoredTable(
            spark, path, f"season BIGINT, balls BIGINT, {sketch_ddl}"
        )

    def add(self, scorebook: Scorebook, label: str = "") -> None:
        """Append sketches for a batch of balls. Re-adding it under its ``label`` is idempotent."""
        matchup_totals = scorebook.match_totals("batter", "bowler", balls="count(*)")
        sketch_aggs = {
            name: f"hll_sketch_agg({expr}, {SKETCH_BITS})"
            for name, expr in SKETCH_EXPRESSIONS.items()
        }
        self._table.append(
            matchup_totals.groupBy("season").agg(
                *sum_columns("balls"), *aliased_columns(**sketch_aggs)
            ),
            label,
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct counts per season and for ``all_seasons`` using only the sketches."""
        estimate_aggs = {
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in SKETCH_EXPRESSIONS
        }
        return (
            self._table.read()
            .rollup("season")
            .agg(
                *aliased_columns(all_seasons="grouping(season) = 1", **estimate_aggs),
                *sum_columns("balls"),
            )
            .select("all_seasons", "season", "balls", *SKETCH_EXPRESSIONS)
        )


def score_quantiles(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 first-innings totals per venue and overall (null ``venue_name``)."""
    totals = (
        balls.filter("inning = 1")
        .groupBy("match_id")
        .agg(*aliased_columns(total="sum(total_runs)"))
    )
    quantiles_expr = (
        f"percentile_approx(total, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})"
    )
    return (
        totals.join(matches.filter("venue_name IS NOT NULL"), "match_id")
        .rollup("venue_name")
        .agg(*aliased_columns(innings="count(*)", scores=quantiles_expr))
        .selectExpr(
            "venue_name", "innings", "scores[0] p10", "scores[1] p50", "scores[2] p90"
        )
    )


def find_frequent_batters(
    raw_deliveries: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find batters that appear in at least a ``min_support`` fraction of deliveries, in one pass.

    A frequent-items sketch tracking 20 / ``min_support`` names has an error below a quarter of
    ``min_support``, so there are no false negatives and no name below half the threshold is returned.
    """
    top_k_expr = (
        f"approx_top_k(batter, {round(2 / min_support)}, {round(20 / min_support)})"
    )
    return (
        raw_deliveries.filter("batter != ''")
        .agg(*aliased_columns(busiest=top_k_expr, total_balls="count(*)"))
        .selectExpr("inline(busiest) AS (player_name, estimated_balls)", "total_balls")
        .filter(f"estimated_balls >= {0.75 * min_support!r} * total_balls")
    )
