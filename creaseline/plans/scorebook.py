"""Data access layer for reports: matches, innings and delivery aggregates, using natural keys.

``FeedScorebook`` computes these directly from the feeds, while ``Warehouse`` reads them from
its stored tables. Every report returns the same rows with either implementation.
"""

from abc import ABC, abstractmethod
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from creaseline.functions.columns import aliased_columns
from creaseline.operators.joins import (
    anti_join,
    nullify_unknown,
    null_safe_join,
    prefilter_by_batch,
)
from creaseline.plans import staging
from creaseline.plans.innings import (
    INNINGS_KEY,
    INNINGS_MEASURES,
    MATCH_ATTRIBUTES,
    aggregate_innings,
)
from creaseline.sources.feeds import Feeds

# For seasons with at most this many matches, deliveries are filtered by match ID at scan time.
MAX_LISTED_MATCHES = 10_000


class Scorebook(ABC):
    """Read interface for loaded match data. DataFrames are evaluated lazily."""

    @abstractmethod
    def matches(self) -> DataFrame:
        """Return one row per match. ``winner`` is null if it is not a known team."""

    @abstractmethod
    def match_details(self) -> DataFrame:
        """Return ``matches`` plus ``city``, nulling any unknown toss winner or player of the match."""

    @abstractmethod
    def venues(self) -> DataFrame:
        """Return one row per ``venue_name``, with its ``city``."""

    @abstractmethod
    def players(self) -> DataFrame:
        """Return one row per known ``player_name``, with an ``is_current`` flag."""

    @abstractmethod
    def innings(self) -> DataFrame:
        """Return one row of totals per match, inning and pair of teams."""

    @abstractmethod
    def match_totals(
        self, *keys: str, where: str = "true", **measures: str
    ) -> DataFrame:
        """Aggregate the loaded deliveries by match and ``keys``.

        The result also includes ``match_id``, ``match_date``, ``season`` and ``venue_name``. This
        pre-aggregation lets callers count matches with a row count instead of a distinct count.
        """

    def for_season(self, season: int | None) -> "Scorebook":
        """Return a scorebook for single-season reports. It may omit other seasons' deliveries."""
        return self

    def only_current(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``player_name`` belongs to a retired player."""
        return anti_join(df, self.players().filter("NOT is_current"), ["player_name"])


class FeedScorebook(Scorebook):
    """A scorebook computed directly from the raw feeds, without writing any tables."""

    def __init__(self, raw_matches: DataFrame, raw_deliveries: DataFrame):
        self._raw_matches = raw_matches
        self._raw_deliveries = raw_deliveries

    @cached_property
    def _first_rows(self) -> DataFrame:
        return staging.first_match_rows(self._raw_matches).drop("city")

    @cached_property
    def _teams(self) -> DataFrame:
        return staging.extract_team_names(self._raw_matches)

    @cached_property
    def _balls(self) -> DataFrame:
        return staging.stage_complete_deliveries(self._raw_deliveries)

    def matches(self) -> DataFrame:
        return nullify_unknown(self._first_rows, self._teams, "winner")

    def match_details(self) -> DataFrame:
        matches = nullify_unknown(self.matches(), self._teams, "toss_winner")
        matches = nullify_unknown(matches, self.players(), "player_of_match")
        return null_safe_join(matches, self.venues(), ["venue_name"])

    def venues(self) -> DataFrame:
        return staging.deduplicate_venues(
            staging.extract_venue_city_pairs(self._raw_matches)
        )

    def players(self) -> DataFrame:
        return staging.extract_player_names(self._raw_deliveries).selectExpr(
            "*", "true AS is_current"
        )

    def innings(self) -> DataFrame:
        partial_totals = self.match_totals(*INNINGS_KEY, **INNINGS_MEASURES)
        return aggregate_innings(
            nullify_unknown(partial_totals, self._teams, "batting_team", "bowling_team")
        )

    def match_totals(
        self, *keys: str, where: str = "true", **measures: str
    ) -> DataFrame:
        # Aggregate before the join to avoid shuffling individual deliveries.
        totals = (
            self._balls.filter(where)
            .groupBy("match_id", *keys)
            .agg(*aliased_columns(**measures))
        )
        dated_matches = self._first_rows.filter("match_date IS NOT NULL").select(
            *MATCH_ATTRIBUTES
        )
        return null_safe_join(totals, dated_matches, ["match_id"], "inner")

    def for_season(self, season: int | None) -> Scorebook:
        if season is None:
            return self
        book = copy(self)
        season_matches = in_season(staging.stage_matches(self._raw_matches), season)
        book._balls = prefilter_by_batch(
            self._balls, season_matches, "match_id", limit=MAX_LISTED_MATCHES
        )
        return book

    def only_current(self, df: DataFrame) -> DataFrame:
        return df


def read_scorebook(spark: SparkSession, data_dir: str) -> FeedScorebook:
    """Create a scorebook from the feeds in ``data_dir``."""
    feeds = Feeds(spark, data_dir)
    return FeedScorebook(feeds.matches, feeds.deliveries)


def in_season(df: DataFrame, season: int | None) -> DataFrame:
    """Filter ``df`` to ``season``, or return it unchanged if ``season`` is None."""
    return df if season is None else df.filter(f"season = {season:d}")
