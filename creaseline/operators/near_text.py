"""Find text pairs at edit distance 1 without comparing all pairs."""

from pyspark.sql import DataFrame


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return all pairs (``low`` < ``high``) at edit distance 1 in a column of distinct ``text``.

    Each text is split into a prefix and suffix at every position, with and without deleting the
    character there. Two distinct texts are one edit apart exactly when they share a prefix and
    suffix and at least one had a character deleted. The join therefore matches only true pairs,
    apart from hash collisions, which are filtered out. ``texts`` is read twice.
    """
    # Force a sort-merge join: the planner underestimates the exploded rows and would broadcast them.
    deletions = (
        _split_hashes(texts, "array(1)")
        .withColumnRenamed("text", "other")
        .hint("merge")
    )
    return (
        deletions.join(_split_hashes(texts, "array(0, 1)"), "halves")
        .filter("text != other")
        .selectExpr("least(text, other) AS low", "greatest(text, other) AS high")
        .distinct()
        .filter("levenshtein(low, high) = 1")
    )


def _split_hashes(texts: DataFrame, deletion_lengths_sql: str) -> DataFrame:
    splits = texts.selectExpr("text", "explode(sequence(0, length(text))) AS cut")
    return (
        splits.selectExpr("*", f"explode({deletion_lengths_sql}) AS dropped")
        .filter("cut + dropped <= length(text)")
        .selectExpr(
            "text",
            "xxhash64(left(text, cut), substr(text, cut + dropped + 1)) AS halves",
        )
    )
