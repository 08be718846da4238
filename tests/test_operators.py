"""Tests for the generic operators, each compared with a naive reference implementation."""

import itertools
import math
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, spark_partition_id

from creaseline.operators import joins, neighbours, ranking, running
from creaseline.operators.graphs import connected_components
from creaseline.operators.near_text import find_one_edit_pairs
from creaseline.operators.partitioning import colocate_unless_skewed
from tests.compare import assert_same_rows, rows_of

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where two thirds of the rows share one key and some keys are null.

    AQE partition coalescing is disabled so that small partitions are not merged.
    """
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(3000).selectExpr(
        "if(id % 3 > 0, 1, nullif(id % 7, 0)) AS key",
        "id",
        "pmod(xxhash64(id), 40) - 5 AS score",
    )


def test_joins_match_null_keys(spark):
    df = spark.sql("FROM VALUES ('a'), ('a'), ('b'), (NULL) AS t(key)")
    lookup_df = spark.sql("FROM VALUES ('a', 1), (NULL, 2) AS t(key, value)")
    expected = [("a", 1), ("a", 1), ("b", None), (None, 2)]
    assert_same_rows(joins.null_safe_join(df, lookup_df, ["key"]), expected)
    assert_same_rows(joins.semi_join(lookup_df, df, ["key"]), lookup_df)
    assert_same_rows(joins.anti_join(df, lookup_df, ["key"]), [("b",)])


def test_as_of_join_includes_effective_date(spark):
    days = [date(2020, 1, day) for day in range(1, 6)]
    events_df = spark.createDataFrame(
        [("a", day) for day in days] + [("b", days[4])], ["key", "day"]
    )
    changes = [("a", days[1], "old"), ("a", days[3], None)]
    versions_df = spark.createDataFrame(changes, ["key", "since", "style"])
    result_df = joins.versions_as_of(
        events_df, versions_df, "key", "day", "since"
    ).orderBy("key", "day")
    assert [row[2] for row in rows_of(result_df)] == [
        None,
        "old",
        "old",
        None,
        None,
        None,
    ]


def test_ranking_matches_window_rank(skewed):
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("score")))
    expected_df = skewed.withColumn("rank", rank)
    assert_same_rows(ranking.with_rank(skewed, ["key"], "score", "rank"), expected_df)
    top_df = ranking.top_n_with_ties(skewed, ["key"], "score", 5, "rank")
    assert_same_rows(top_df, expected_df.filter("rank <= 5"))


def test_running_totals_accumulate_across_blocks(skewed):
    window = Window.partitionBy("key").orderBy(desc("id"))
    expected_df = skewed.select(
        "*", F.count("*").over(window), F.sum("score").over(window)
    )
    totals_df = running.with_running_totals(
        skewed, ["key"], [desc("id")], number="1", total="score"
    )
    assert_same_rows(totals_df, expected_df)


def test_trailing_window_spans_chunk_boundaries(skewed):
    def build_columns(window):
        return {"recent": F.sum("score").over(window.rowsBetween(-4, 0))}

    key_window = Window.partitionBy("key").orderBy("id")
    numbered_df = skewed.withColumn("number", row_number().over(key_window))
    chunked_df = running.with_trailing_window(
        numbered_df, ["key"], "number", 4, build_columns, chunk_rows=7
    )
    assert_same_rows(chunked_df, numbered_df.withColumns(build_columns(key_window)))


@pytest.mark.parametrize(("crowded_rows", "together"), [(3000, True), (1000, False)])
def test_key_is_colocated_unless_skewed(skewed, crowded_rows, together):
    partitioned_df = colocate_unless_skewed(skewed.repartition(4), "key", crowded_rows)
    rows = rows_of(partitioned_df.select("key", spark_partition_id()))
    partition_ids = {partition_id for key, partition_id in rows if key == 1}
    assert (len(partition_ids) == 1) == together


def assert_components(spark, num_nodes, edges):
    components = {node: {node} for node in range(num_nodes)}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        spark.range(num_nodes).toDF("node"),
        spark.createDataFrame(edges, "source LONG, target LONG"),
    )
    assert_same_rows(
        result_df, [(node, min(component)) for node, component in components.items()]
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 24), st.integers(0, 24)), min_size=12, max_size=30
    )
)
def test_connected_components_on_random_graphs(spark, edges):
    assert_components(spark, 25, edges)


def test_long_chain_forms_single_component(spark):
    chain = random.Random(0).sample(range(200), 200)
    assert_components(spark, 201, list(itertools.pairwise(chain)))


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@few_examples
@given(
    st.sets(st.text("ab\N{CRICKET BAT AND BALL}", max_size=5), min_size=20, max_size=60)
)
def test_finds_each_one_edit_pair_exactly_once(spark, texts):
    pairs = itertools.combinations(sorted(texts), 2)
    result_df = find_one_edit_pairs(
        spark.createDataFrame([(text,) for text in texts], ["text"])
    )
    assert_same_rows(result_df, [pair for pair in pairs if is_one_edit_apart(*pair)])


@pytest.mark.parametrize("size", [1, 3, 400])
def test_nearest_neighbours_are_exact_with_duplicate_coordinates(
    spark, monkeypatch, size
):
    monkeypatch.setattr(neighbours, "DEPTH_PER_PASS", 3)
    rng = random.Random(size)
    points = {
        f"p{n}": (
            (0.5, 0.5)
            if n % 3 == 0
            else (rng.random(), rng.choice([0.0, rng.random()]))
        )
        for n in range(size)
    }
    points_df = spark.createDataFrame(
        [(name, *coords) for name, coords in points.items()], ["id", "x", "y"]
    )
    actual = rows_of(
        neighbours.nearest_neighbours(
            points_df, "id", ["x", "y"], count=5, cell_rows=16
        )
    )

    expected = []
    for name, coords in points.items():
        distances = sorted(
            math.dist(coords, points[other]) for other in points if other != name
        )
        expected += [
            (name, distance, rank) for rank, distance in enumerate(distances[:5], 1)
        ]
    assert_same_rows(
        [(name, distance, rank) for name, _, distance, rank in actual], expected
    )
    assert len(
        {(name, neighbour) for name, neighbour, *_ in actual if name != neighbour}
    ) == len(actual)
    for name, neighbour, distance, _ in actual:
        assert distance == pytest.approx(math.dist(points[name], points[neighbour]))


def test_repeated_splits_keep_cells_balanced(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "POINTS_PER_TASK", 1000)
    points_df = spark.range(8192).selectExpr(
        "string(id) AS name",
        "exp(hash(id) / 3e8) AS x",
        "double(hash(-id)) / 1e9 AS y",
        "0L AS cell",
        "0D AS reach",
    )
    for size in (8192, 1024):
        points_df = neighbours.Cutting.fit(points_df, ["x", "y"], size, depth=3).send(
            points_df, ["x", "y"]
        )
    cell_sizes = [count for _, count in points_df.groupBy("cell").count().collect()]
    assert (len(cell_sizes), sum(cell_sizes)) == (64, 8192) and max(
        cell_sizes
    ) < 3 * 128
