"""Shared model helpers for feature assembly, time-based train/test splits and prediction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from creaseline.session import materialize_checkpoint

RIDGE_PENALTY = 0.001
# Weight of the prior, in training rows. Limits overfitting when there are few matches.
PRIOR_ROWS = 4
TOLERANCE = 1e-4


def assemble_features(df: DataFrame, features: dict[str, str]) -> DataFrame:
    """Add a ``features`` vector from named SQL expressions, with nulls as 0, and checkpoint."""
    features_sql = ", ".join(
        f"coalesce(DOUBLE({expr}), 0)" for expr in features.values()
    )
    return materialize_checkpoint(
        df.withColumn("features", array_to_vector(F.expr(f"array({features_sql})")))
    )


def train_test_split_by_date(
    df: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split by match date into a training set (before ``cutoff``) and a test set (on or after)."""
    return df.filter(f"match_date < DATE '{cutoff}'"), df.filter(
        f"match_date >= DATE '{cutoff}'"
    )


def predict_probability(
    train_df: DataFrame, test_df: DataFrame, label_expr: str, output_col: str
) -> DataFrame:
    """Add to ``test_df`` the probability that ``label_expr`` is true, using logistic regression.

    Falls back to the smoothed positive rate if the training set is empty or has only one class.
    """
    num_positives, num_rows = train_df.selectExpr(
        f"count_if({label_expr})", "count(*)"
    ).first()
    if num_positives in (0, num_rows):
        return test_df.withColumn(output_col, lit((num_positives + 1) / (num_rows + 2)))
    labelled_df = train_df.selectExpr("features", f"DOUBLE({label_expr}) AS label")
    model = LogisticRegression(
        regParam=RIDGE_PENALTY + PRIOR_ROWS / num_rows, tol=TOLERANCE
    ).fit(labelled_df)
    return model.transform(test_df).withColumn(
        output_col, vector_to_array("probability")[1]
    )
