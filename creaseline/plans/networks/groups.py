"""Grouping of teams and players by connected components."""

from pyspark.sql import DataFrame

from creaseline.functions.columns import aliased_columns
from creaseline.operators.graphs import connected_components
from creaseline.operators.joins import null_safe_join
from creaseline.operators.reshape import distinct_values
from creaseline.plans.registries import latest_profiles
from creaseline.plans.staging import blanks_to_null
from creaseline.session import materialize_checkpoint


def franchise_lineage(matches: DataFrame, team_updates: DataFrame) -> DataFrame:
    """Map each team name to its franchise: its component in the undirected rename graph."""
    renames = blanks_to_null(team_updates).selectExpr(
        "team_name AS source", "former_name AS target"
    )
    name_pairs = renames.union(matches.select("team1", "team2"))
    components = connected_components(
        distinct_values(name_pairs, name_pairs.columns, "node"), renames
    )
    wins = matches.groupBy(*aliased_columns(node="winner")).agg(
        *aliased_columns(wins="count(*)")
    )
    latest_updates = latest_profiles(team_updates, "team_name").selectExpr(
        "team_name AS node", "struct(valid_from, update_no, team_name) AS latest"
    )
    franchises = (
        components.join(wins, "node", "left")
        .join(latest_updates, "node", "left")
        .groupBy("component")
        .agg(
            *aliased_columns(
                name_count="count(*)",
                current_name="max(latest).team_name",
                franchise_wins="coalesce(sum(wins), 0)",
            )
        )
    )
    return null_safe_join(components, franchises, ["component"]).withColumnsRenamed(
        {"node": "team_name", "component": "franchise"}
    )


def partner_network_components(raw_deliveries: DataFrame) -> DataFrame:
    """Return each batter's connected component in the batting partnership graph."""
    # A batter with a null partner gets a self-loop, which keeps them in the graph.
    edges = blanks_to_null(raw_deliveries).selectExpr(
        "least(batter, non_striker) AS source",
        "greatest(batter, non_striker) AS target",
    )
    edges = materialize_checkpoint(edges.distinct().dropna())
    players = (
        edges.selectExpr(
            "stack(2, source, target) AS node", "source != target AS is_partner"
        )
        .groupBy("node")
        .agg(*aliased_columns(partners="count_if(is_partner)"))
    )
    components = connected_components(players, edges)
    component_sizes = components.groupBy("component").agg(
        *aliased_columns(component_size="count(*)")
    )
    return null_safe_join(components, component_sizes, ["component"]).selectExpr(
        "node AS player_name", "component", "component_size", "partners"
    )
