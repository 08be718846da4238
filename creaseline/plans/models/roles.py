"""Player role classification from batting, bowling and fielding statistics."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from creaseline.functions.columns import aliased_columns, sum_columns
from creaseline.plans.models.training import assemble_features
from creaseline.plans.staging import stage_deliveries

ROLE_FEATURES = {
    "balls_faced": "faced / matches",
    "balls_bowled": "bowled / matches",
    "stumpings": "stumpings / matches",
    "catches": "catches / matches",
    "batting_over": "try_divide(batting_overs, faced)",
    "scoring_rate": "try_divide(runs, faced)",
    "matches": "matches",
}

# Birth month is independent of role, so players born in the first quarter form the test set.
SPLIT_SQL = """
    CASE WHEN player_role IS NULL THEN 'unlabelled' WHEN quarter(dob) = 1 THEN 'test'
    ELSE 'train' END
"""


def build_role_features(raw_deliveries: DataFrame) -> DataFrame:
    """Aggregate batting, bowling and fielding totals for each player who has batted or bowled."""
    player_events = stage_deliveries(raw_deliveries).selectExpr(
        "*",
        "stack(3, batter, 'bat', bowler, 'bowl', fielder, 'field') AS (player_name, part)",
    )
    agg_exprs = {
        "faced": "count_if(part = 'bat')",
        "runs": "sum(batsman_runs) FILTER (WHERE part = 'bat')",
        "batting_overs": "sum(over_num) FILTER (WHERE part = 'bat')",
        "bowled": "count_if(part = 'bowl')",
        "stumpings": "count_if(part = 'field' AND lower(dismissal_kind) = 'stumped')",
        "catches": "count_if(part = 'field' AND lower(dismissal_kind) = 'caught')",
    }
    return (
        player_events.filter("player_name IS NOT NULL")
        .groupBy("player_name", "match_id")
        .agg(*aliased_columns(**agg_exprs))
        .groupBy("player_name")
        .agg(*aliased_columns(matches="count(*)"), *sum_columns(*agg_exprs))
        .filter("faced + bowled > 0")
    )


def predict_roles(
    raw_deliveries: DataFrame, profiles: DataFrame, seed: int = 0
) -> DataFrame:
    """Return each player's ``predicted_role`` from a random forest fitted on the training split."""
    players = build_role_features(raw_deliveries).join(profiles, "player_name", "left")
    players = assemble_features(
        players.withColumn("split", expr(SPLIT_SQL)), ROLE_FEATURES
    )
    train_df = players.filter("split = 'train'")
    if train_df.isEmpty():
        predictions = players.withColumn("predicted_role", lit(None).cast("string"))
    else:
        label_indexer = StringIndexer(inputCol="player_role", outputCol="label").fit(
            train_df
        )
        model = RandomForestClassifier(seed=seed).fit(label_indexer.transform(train_df))
        predicted_role = get(lit(label_indexer.labels), expr("INT(prediction)"))
        predictions = model.transform(players).withColumn(
            "predicted_role", predicted_role
        )
    return predictions.selectExpr(
        "player_name", "player_role AS known_role", "split", "predicted_role"
    )
