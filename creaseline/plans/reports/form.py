"""Form reports comparing each batter's recent matches with their career averages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, expr

from creaseline.functions.arithmetic import bucketize, mean
from creaseline.functions.columns import aliased_columns, normalize_numeric_types
from creaseline.functions.cricket import strike_rate
from creaseline.operators.ranking import first_n_per_key
from creaseline.plans.scorebook import Scorebook, in_season

RECENT_MATCHES = 5
FORM_ROW_LIMIT = 20
MIN_CAREER_MEAN = 5

# Labels for a recent mean below 0.8x, between 0.8x and 1.2x, and above 1.2x the career mean.
FORM_LABELS = ("❄️  Out of Form", "➡️  Average", "🔥 In Form")

FORM_COLUMNS = ("player_name", "avg_last_5", "career_avg", "form_delta")


def batter_scores(book: Scorebook) -> DataFrame:
    """Aggregate ``runs`` and ``balls`` per batter and match."""
    scores = book.match_totals("batter", runs="sum(batsman_runs)", balls="count(*)")
    return scores.withColumnRenamed("batter", "player_name")


def latest_match_order() -> list[Column]:
    """Return sort keys for the most recent match first, breaking ties by highest match ID."""
    return [desc("match_date"), desc("match_id")]


def form_order() -> list[Column]:
    """Return sort keys for the highest ``form_delta`` first, breaking ties by player name."""
    return [desc("form_delta"), asc("player_name")]


def compute_form(
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    last_n: int = RECENT_MATCHES,
    **extra_aggs: str | Column
) -> DataFrame:
    """Compute each batter's recent and overall mean runs, and the difference between them.

    The last ``last_n`` matches are selected with a top-N window, flagged ``is_recent`` and
    unioned with all scores, so no task has to sort a long career's entire match history.
    ``extra_aggs`` are additional aggregations over that union.
    """
    group_keys = [*group_cols, "player_name"]
    recent_scores = first_n_per_key(
        scores, group_keys, latest_match_order(), last_n
    ).selectExpr("*", "true AS is_recent")
    combined_scores = recent_scores.union(scores.selectExpr("*", "false AS is_recent"))
    means = combined_scores.groupBy(*group_keys).agg(
        *aliased_columns(
            avg_last_5=mean("runs", where="is_recent"),
            career_avg=mean("runs", where="NOT is_recent"),
            **extra_aggs,
        )
    )
    return means.withColumn("form_delta", expr("avg_last_5 - career_avg"))


def compute_labelled_form(book: Scorebook, last_n: int = RECENT_MATCHES) -> DataFrame:
    """Compute form for every current batter, with mean strike rates and a status label."""
    scores = batter_scores(book).withColumn("rate", strike_rate("runs", "balls"))
    form = compute_form(
        scores,
        last_n=last_n,
        sr_last_5=mean("rate", where="is_recent"),
        career_sr=mean("rate", where="NOT is_recent"),
    )
    status = bucketize(
        "avg_last_5", "0.8 * career_avg", "1.2 * career_avg", FORM_LABELS
    )
    return normalize_numeric_types(
        book.only_current(form).select(
            *FORM_COLUMNS, "sr_last_5", "career_sr", status.alias("form_status")
        )
    )


def player_form_index(
    book: Scorebook, last_n: int = RECENT_MATCHES, limit: int = FORM_ROW_LIMIT
) -> DataFrame:
    """Return the batters whose recent mean most exceeds their career mean."""
    return compute_labelled_form(book, last_n).orderBy(*form_order()).limit(limit)


def compute_qualified_form(
    book: Scorebook,
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    last_n: int = RECENT_MATCHES,
    min_avg: float = MIN_CAREER_MEAN,
) -> DataFrame:
    """Compute form for current batters whose mean runs in ``scores`` exceed ``min_avg``."""
    form = compute_form(scores, group_cols, last_n).filter(col("career_avg") > min_avg)
    return normalize_numeric_types(
        book.only_current(form).select(*group_cols, *FORM_COLUMNS)
    )


def season_player_form(
    book: Scorebook,
    season: int | None = None,
    last_n: int = RECENT_MATCHES,
    min_avg: float = MIN_CAREER_MEAN,
    limit: int = FORM_ROW_LIMIT,
) -> DataFrame:
    """Return the top batters by form. Given a season, ``career_avg`` holds that season's mean."""
    scores = in_season(batter_scores(book.for_season(season)), season)
    form = compute_qualified_form(book, scores, (), last_n, min_avg)
    return form.orderBy(*form_order()).limit(limit)
