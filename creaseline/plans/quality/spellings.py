"""Fuzzy matching and canonicalization of name spellings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from creaseline.functions.columns import aliased_columns, sum_columns
from creaseline.functions.names import normalize_name
from creaseline.operators.joins import null_safe_join
from creaseline.operators.near_text import find_one_edit_pairs
from creaseline.operators.ranking import first_n_per_key
from creaseline.session import materialize_checkpoint, materialize_parquet

# A misspelling is assumed to appear at most half as often as the correct name.
COMMON_TO_RARE_RATIO = 2


def find_name_variants(names: DataFrame) -> DataFrame:
    """Return all pairs in a column of distinct names within edit distance 1 after normalization."""
    spellings = materialize_checkpoint(
        names.toDF("name").withColumn("text", normalize_name("name"))
    )
    spellings = spellings.filter("text != ''")
    normalized_names = spellings.select("text").distinct()
    similar_pairs = normalized_names.selectExpr(
        "text AS low", "text AS high", "0L AS distance"
    ).union(find_one_edit_pairs(normalized_names).selectExpr("low", "high", "1L"))
    return (
        similar_pairs.join(spellings.selectExpr("text AS low", "name AS one"), "low")
        .join(spellings.selectExpr("text AS high", "name AS other"), "high")
        .filter("distance = 1 OR one < other")
        .selectExpr(
            "least(one, other) AS name_a", "greatest(one, other) AS name_b", "distance"
        )
    )


def resolve_canonical_names(
    appearances: DataFrame, birth_dates: DataFrame
) -> DataFrame:
    """Map each ``player_name`` to its most frequent spelling, ``person_name``.

    Names with the same normalized form are merged. A rare form is also merged into a common one at
    edit distance 1 if their teams, matches and dates of birth support the merge.
    """
    spellings = appearances.groupBy("player_name").agg(
        *aliased_columns(uses="count(*)")
    )
    spellings = materialize_parquet(
        spellings.withColumn("text", normalize_name("player_name"))
    )
    normalized_names = spellings.groupBy("text").agg(
        *sum_columns("uses"),
        *aliased_columns(person_name="min(struct(-uses, player_name)).player_name"),
    )
    attributes = appearances.selectExpr(
        "player_name",
        "stack(2, 'team', team_name, 'match', STRING(match_id)) AS (trait, value)",
    ).union(birth_dates.selectExpr("player_name", "'birth'", "STRING(dob)"))

    confirmed_pairs = _filter_corroborated_pairs(
        _find_merge_candidates(normalized_names), spellings, attributes.dropna()
    )
    best_pairs = first_n_per_key(
        confirmed_pairs, ["rare"], [desc("common_uses"), "common_name"]
    )
    return (
        null_safe_join(
            spellings, normalized_names.select("text", "person_name"), ["text"]
        )
        .join(best_pairs.withColumnRenamed("rare", "text"), "text", "left")
        .selectExpr("player_name", "coalesce(common_name, person_name) AS person_name")
    )


def _find_merge_candidates(normalized_names: DataFrame) -> DataFrame:
    """Pair each ``rare`` form with every sufficiently more ``common`` form at edit distance 1."""
    symmetric_pairs_sql = "stack(2, low, high, high, low) AS (rare, common)"
    common_names = normalized_names.selectExpr(
        "text AS common", "uses AS common_uses", "person_name AS common_name"
    )
    return (
        find_one_edit_pairs(normalized_names.select("text"))
        .selectExpr(symmetric_pairs_sql)
        .join(normalized_names.selectExpr("text AS rare", "uses AS rare_uses"), "rare")
        .join(common_names, "common")
        .filter(f"{COMMON_TO_RARE_RATIO} * rare_uses <= common_uses")
    )


def _filter_corroborated_pairs(
    pairs: DataFrame, spellings: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Keep pairs that share a team, never share a match, and share a birth date if both have one."""
    pair_keys = ["rare", "common_name", "common_uses"]
    pair_members = pairs.selectExpr(
        *pair_keys, "stack(2, rare, true, common, false) AS (text, is_rare)"
    )
    candidate_names = materialize_parquet(
        pair_members.join(spellings, "text").select(
            *pair_keys, "is_rare", "player_name"
        )
    )
    return (
        attributes.join(candidate_names, "player_name")
        .groupBy(*pair_keys, "trait", "value")
        .agg(
            *aliased_columns(
                of_rare="bool_or(is_rare)", of_common="bool_or(NOT is_rare)"
            )
        )
        .groupBy(*pair_keys)
        .agg(
            *aliased_columns(
                same_team="bool_or(trait = 'team' AND of_rare AND of_common)",
                same_match="bool_or(trait = 'match' AND of_rare AND of_common)",
                same_birth="bool_or(trait = 'birth' AND of_rare AND of_common)",
                rare_is_born="bool_or(trait = 'birth' AND of_rare)",
                common_is_born="bool_or(trait = 'birth' AND of_common)",
            )
        )
        .filter("same_team AND NOT same_match")
        .filter("same_birth OR NOT (rare_is_born AND common_is_born)")
        .select(*pair_keys)
    )
