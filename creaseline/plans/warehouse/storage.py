"""Table types for the star schema and their surrogate key strategies."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    rank,
    when,
    xxhash64,
)

from creaseline.functions.columns import aliased_columns
from creaseline.functions.keys import surrogate_key
from creaseline.operators.joins import null_safe_join, prefilter_by_batch
from creaseline.operators.partitioning import estimate_num_partitions
from creaseline.plans.staging import POSITION_COLUMNS
from creaseline.session import changed_settings, materialize_parquet
from creaseline.sources.folders import Folder
from creaseline.sources.keyed_tables import RestatableTable, UpsertTable
from creaseline.sources.tables import StoredTable

TARGET_FILE_BYTES = 128 * 1024 * 1024
BALL_SORT_COLUMNS = ("match_date", *POSITION_COLUMNS)
# Keep input splits small: a delivery takes about 10 bytes in Parquet but 500 during a sort.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "4m"}
# Write pre-sorted ranges without re-sorting, and keep each season in its own tasks after the union.
SORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    "spark.sql.unionOutputPartitioning": "false",
}


class HashKeyedDimension(StoredTable):
    """A dimension whose ``key`` is a hash of its natural key, so facts derive it without a join.

    A few hash collisions are expected among billions of members. The later member then gets a
    salted key, which is recorded in a dedicated side table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        natural_key: Sequence[str],
    ):
        super().__init__(spark, path, schema, sort_by=[key], looked_up_by=[key])
        self._key, self._natural_key = key, natural_key
        self._salted = UpsertTable(spark, f"{path}/salted", schema, natural_key)

    def key_of(self, *columns: str, known: str = "true") -> Column:
        """Return the surrogate key for the given natural key columns.

        The key is null if the name is null or the ``known`` condition does not hold.
        """
        key = surrogate_key(*columns, known=known)
        for member in self._salted.read().collect() if self._salted.commits() else ():
            values = (member[column] for column in self._natural_key)
            conditions = (
                col(column).eqNullSafe(value) for column, value in zip(columns, values)
            )
            key = when(
                reduce(and_, conditions, expr(known)), member[self._key]
            ).otherwise(key)
        return key

    def near(self, members: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``members``, pruning the scan for small batches."""
        if self.is_small():
            return self.read()
        keys = members.select(self.key_of(*self._natural_key).alias(self._key))
        return prefilter_by_batch(self.read(), keys, self._key)

    def unseen(self, members: DataFrame) -> DataFrame:
        """Return the members not yet stored, each with an unused key. The input must be distinct."""
        members = materialize_parquet(members)
        collision_window = Window.partitionBy(self._key).orderBy(
            "is_new", *self._natural_key
        )
        while True:
            existing = self.near(members)
            new_members = null_safe_join(
                members, existing.select(*self._natural_key), self._natural_key, "anti"
            )
            new_members = new_members.withColumn(
                self._key, self.key_of(*self._natural_key)
            )
            key_assignments = existing.selectExpr(
                self._key, *self._natural_key, "false AS is_new"
            ).union(new_members.selectExpr(self._key, *self._natural_key, "true"))
            collisions = key_assignments.withColumn(
                "turn", rank().over(collision_window)
            ).filter("is_new AND turn > 1")
            if collisions.isEmpty():
                return new_members
            self._salted.update(
                collisions.withColumn(self._key, xxhash64(*key_assignments.columns))
            )

    def completed(self, df: DataFrame, *roles: str) -> DataFrame:
        """Look up ``<role>_key`` for each role, resolving late-arriving dimension members."""
        for role in roles:
            key_lookup = (
                self.read()
                .select(*self._natural_key, self._key)
                .toDF(role, f"{role}_key")
            )
            df = null_safe_join(df.drop(f"{role}_key"), key_lookup, [role])
        return df


class BallTable(RestatableTable):
    """Delivery facts, partitioned by season, sorted in play order and keyed by ``delivery_key``.

    Hash keys would collide among trillions of deliveries, so each write assigns increasing,
    non-consecutive keys above the current high-water mark.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        lookup_columns = ("match_id", "batter", "bowler")
        super().__init__(
            spark,
            path,
            schema,
            ["season"],
            sort_by=BALL_SORT_COLUMNS,
            looked_up_by=lookup_columns,
        )

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact multiple commits into files of about ``file_bytes`` within each season partition.

        A file holds far more rows than one task can sort, so it is built by coalescing range
        partitions that are sorted separately.
        """
        commits = self.commits()
        if len(commits) < 2:
            return
        target_files_agg = aliased_columns(
            files=f"greatest(sum(file_size) DIV {file_bytes:d}, 1)"
        )
        small_seasons_df = self.read()
        large_season_dfs = []
        season_stats = self.files().groupBy("season").agg(*target_files_agg)
        season_stats = null_safe_join(
            small_seasons_df.groupBy("season").count(), season_stats, ["season"]
        )
        for season, num_rows, num_files in season_stats.collect():
            if (
                num_partitions := num_files
                * estimate_num_partitions(num_rows // num_files)
            ) > 1:
                in_season = col("season").eqNullSafe(season)
                season_df = small_seasons_df.filter(in_season).repartitionByRange(
                    num_partitions, *BALL_SORT_COLUMNS, "entry_no"
                )
                large_season_dfs.append(
                    season_df.sortWithinPartitions(*BALL_SORT_COLUMNS).coalesce(
                        num_files
                    )
                )
                small_seasons_df = small_seasons_df.filter(~in_season)
        small_seasons_df = small_seasons_df.repartition("season").sortWithinPartitions(
            "season", *BALL_SORT_COLUMNS
        )
        with changed_settings(
            self.spark, SORTED_WRITE_SETTINGS if large_season_dfs else {}
        ):
            commit_number = super()._save(
                reduce(DataFrame.union, large_season_dfs, small_seasons_df),
                is_sorted=True,
            )
        self._commit(commit_number, "replace", commits[-1].label)

    def _save(self, df: DataFrame, is_sorted: bool = False) -> int:
        marker_folder = Folder(self.spark, f"{self.path}/_highest_key")
        high_water_mark = max(map(int, marker_folder.names()), default=0)
        key = coalesce(
            "delivery_key", monotonically_increasing_id() + (high_water_mark + 1)
        )
        with changed_settings(df.sparkSession, SMALL_SPLIT_SETTINGS):
            commit_number = super()._save(
                df.to(self.schema).withColumn("delivery_key", key), is_sorted
            )
        (max_key,) = (
            self.read_commits([commit_number]).agg(F.max("delivery_key")).first()
        )
        if (max_key or 0) > high_water_mark:
            marker_folder.mark(str(max_key))
        return commit_number


class InningsTable(UpsertTable):
    """Innings facts, upserted by match. A row with null ``balls`` is a tombstone for its match."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, ["match_id"])

    def read(self) -> DataFrame:
        return super().read().filter("balls IS NOT NULL")

    def rows_of(self, batch: DataFrame) -> DataFrame:
        return super().rows_of(batch).filter("balls IS NOT NULL")
