"""Spark SQL quality rules with cutoffs calibrated to bound the false rejection rate.

This follows "Learn then Test" (Angelopoulos et al., 2021). In each stratum, a third of the labelled
rows is used to fit a candidate cutoff for every rule. The rest are a holdout, on which the
candidate cutoffs and progressively looser versions are evaluated with an exact binomial test of how
many good rows they reject. Fixed-sequence testing within each stratum and a Bonferroni correction
across strata make the guarantee hold for all strata and all rules simultaneously.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from creaseline.functions.columns import aliased_columns
from creaseline.llm.frames import (
    clean_binary_labels,
    unique_column_name,
    with_struct_fields,
)
from creaseline.operators.joins import null_safe_join
from creaseline.operators.partitioning import fits_broadcast
from creaseline.session import materialize_parquet

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# Each rule computes a ratio from 0 to 1 and rejects texts above its cutoff.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_phrases": "n_repeat_words / greatest(n_words, 1)",
    "doubled_words": "n_doubled_words / greatest(n_words, 1)",
}
# Factors by which candidate cutoffs may be loosened.
CUTOFF_MULTIPLIERS = (1.0, 1.1, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0)
# A candidate must reject MIN_BAD_ROWS bad rows, plus COST_OF_GOOD_ROW per good row it rejects.
MIN_BAD_ROWS, COST_OF_GOOD_ROW = 2, 10
GRID_SIZE = 1000
WHITESPACE_CLASS = r"\\x20\\x09-\\x0D"


def filter_by_quality_rules(
    docs: DataFrame, labels: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Calibrate cutoffs and return the rows that pass ``apply_cutoffs``, with their statistics.

    Statistics are computed twice only for labelled texts. No wide rows are materialized, and texts
    are not shuffled as long as the labelled ids are small enough to broadcast.
    """
    ids = labels.select("doc_id")
    labelled = docs.join(
        broadcast(ids) if fits_broadcast(ids) else ids, "doc_id", "semi"
    )
    cutoffs = calibrate_cutoffs(with_text_statistics(labelled), labels, stratum_col)
    return apply_cutoffs(with_text_statistics(docs), cutoffs, stratum_col).filter(
        "kept"
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts used by the rules, and a ``base_failed`` flag for short or repetitive texts.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_lines`` (non-blank
    lines), ``n_dup_lines`` (duplicates of an earlier line), ``n_doubled_words`` (words equal to the
    previous word), and ``n_repeat_words`` (words in 5-grams that repeat within the text).

    Null text is treated as empty. Rows are processed independently, including duplicates and null
    ids. Existing columns with the output names are replaced. Empty input produces empty output.
    """
    counts = f"""named_struct(
        'n_words', bigint(size(words)),
        'word_chars', bigint(length(array_join(words, ''))),
        'n_symbols', bigint(regexp_count(body, '[#*$%&|<>]')),
        'n_capitals', bigint(regexp_count(body, '[A-Z]')),
        'n_lines', bigint(size(lines)),
        'n_dup_lines', bigint(size(lines) - size(array_distinct(lines))),
        'n_doubled_words', bigint(size(filter(words, (word, i) -> word = get(words, i - 1)))),
        'n_repeat_words', bigint({_repeated_word_count_sql()}))"""
    lines = f"filter(split(body, '\\n'), line -> line RLIKE '[^{WHITESPACE_CLASS}]')"
    words = f"regexp_extract_all(body, '[^{WHITESPACE_CLASS}]+', 0)"
    body = "coalesce(string(text), '')"
    stats = _sql_let(
        "body", body, _sql_let("words", words, _sql_let("lines", lines, counts))
    )
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return with_struct_fields(docs, expr(stats)).withColumn("base_failed", expr(failed))


def calibrate_cutoffs(
    stats_df: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_risk: float = 0.05,
    significance_level: float = 0.05,
) -> DataFrame:
    """Return each stratum's strictest cutoffs with a false rejection rate of at most ``max_risk``.

    ``stats_df`` comes from ``with_text_statistics``. Good rows have ``labels.quality`` 1 and pass
    the base rules. The probability that any stratum exceeds ``max_risk`` is at most
    ``significance_level``. The result has the test statistics and one column per rule, which is
    null if the rule has no useful cutoff. Strata with too few labels to pass the test are omitted.

    Null is treated as its own stratum. Null and conflicting labels are ignored, and duplicate
    rows count once.
    """
    ratios = stats_df.filter("NOT base_failed").select(
        "doc_id", *aliased_columns(stratum=col(stratum_col), **RULES)
    )
    labelled = materialize_parquet(
        ratios.join(clean_binary_labels(labels, "quality"), "doc_id").distinct()
    )
    is_train = pmod(xxhash64("doc_id"), lit(3)) == 0
    candidates = materialize_parquet(_propose_cutoffs(labelled.filter(is_train)))
    holdout = null_safe_join(
        labelled.filter(~is_train).filter("label = 1"), candidates, ["stratum"], "inner"
    )
    is_rejected = " OR ".join(f"{rule} > leniency * proposed.{rule}" for rule in RULES)
    test_results = (
        holdout.withColumn("leniency", explode(lit(list(CUTOFF_MULTIPLIERS))))
        .groupBy("stratum", "proposed", "leniency")
        .agg(
            *aliased_columns(
                good_rows="count(*)", good_rejected=f"count_if({is_rejected})"
            )
        )
        .withColumn("p_value", binomial_tail("good_rejected", "good_rows", max_risk))
    )
    # Looser cutoffs never reject more rows, so their p-values are no higher. Selecting the strictest
    # passing version is therefore equivalent to fixed-sequence testing from the loosest.
    is_strictest = (
        row_number().over(Window.partitionBy("stratum").orderBy("leniency")) == 1
    )
    return (
        test_results.filter(
            col("p_value") <= significance_level / max(candidates.count(), 1)
        )
        .withColumn("is_chosen", is_strictest)
        .filter("is_chosen")
        .selectExpr(
            "stratum",
            *(f"leniency * proposed.{rule} AS {rule}" for rule in RULES),
            *("good_rows", "good_rejected", "p_value"),
        )
    )


def apply_cutoffs(
    stats_df: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add ``broken_rules``, and a ``kept`` flag for rows that pass all calibrated and base rules.

    A ratio equal to its cutoff passes. Only the base rules apply to strata without cutoffs.
    No rows are filtered out. Existing columns with the output names are replaced.
    """
    cutoffs = materialize_parquet(cutoffs)
    cutoffs_col = unique_column_name(stats_df, "limits")
    lookup = cutoffs.select(
        col("stratum").alias(stratum_col), struct(*RULES).alias(cutoffs_col)
    )
    joined = null_safe_join(
        stats_df,
        broadcast(lookup) if fits_broadcast(cutoffs) else lookup,
        [stratum_col],
    )
    violations = [
        when(expr(f"{ratio} > {cutoffs_col}.{rule}"), rule)
        for rule, ratio in RULES.items()
    ]
    return (
        joined.withColumn("broken_rules", array_compact(array(*violations)))
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
        .drop(cutoffs_col)
    )


def binomial_tail(successes: str, trials: str, probability: float) -> Column:
    """Return the exact binomial CDF at ``successes``, or 1 if that is at or above the mean.

    Terms are summed in log space, in chunks of 1,000, to support any number of trials.
    """
    log_term = f"(so_far.term + ln(({trials} - i + 1) / i * {probability / (1 - probability)}D))"
    add_term = f"named_struct('term', {log_term}, 'total', {log_term} + log1p(exp(so_far.total - {log_term})))"
    log_prob_zero = f"{trials} * {math.log1p(-probability)}D"
    chunk = f"filter(sequence(start + 1, start + 1000), i -> i <= {successes})"
    return expr(f"""
        IF({successes} >= {trials} * {probability}D, 1D, aggregate(
            sequence(0L, {successes}, 1000L),
            named_struct('term', {log_prob_zero}, 'total', {log_prob_zero}),
            (before, start) -> aggregate({chunk}, before, (so_far, i) -> {add_term}),
            sums -> exp(sums.total)))
    """)


def _propose_cutoffs(labelled: DataFrame) -> DataFrame:
    """Return, per stratum and rule, the ``proposed`` cutoff that best separates bad and good rows.

    Each cutoff is the midpoint of two observed ratios. Ratios are binned on a fixed grid, which
    bounds the window partition size regardless of stratum size.
    """
    desc_window = Window.partitionBy("stratum", "rule").orderBy(desc("level"))
    candidates = (
        labelled.unpivot(["stratum", "label"], list(RULES), "rule", "share")
        .groupBy("stratum", "rule", ceil(col("share") * GRID_SIZE).alias("level"))
        .agg(*aliased_columns(gain=f"sum(IF(label = 0, 1, -{COST_OF_GOOD_ROW}))"))
        .select(
            "stratum",
            "rule",
            F.sum("gain").over(desc_window).alias("total"),
            (
                (col("level") - 1 + lead("level").over(desc_window)) / (2 * GRID_SIZE)
            ).alias("cutoff"),
        )
        .filter(f"total >= {MIN_BAD_ROWS} AND cutoff IS NOT NULL")
    )
    best_cutoffs = {
        rule: f"max_by(cutoff, struct(total, cutoff)) FILTER (WHERE rule = '{rule}')"
        for rule in RULES
    }
    return candidates.groupBy("stratum").agg(
        struct(*aliased_columns(**best_cutoffs)).alias("proposed")
    )


def _sql_let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the ``words`` covered by a repeated n-gram.

    Most texts take the fast path, where all n-gram hashes are distinct. Otherwise, the n-grams
    themselves are sorted so that duplicates are adjacent.
    """
    starts = f"sequence(0, size(words) - {REPEAT_WINDOW})"
    ngram = ", ".join(f"words[i + {offset}]" for offset in range(REPEAT_WINDOW))
    n_distinct_hashes = (
        f"size(array_distinct(transform({starts}, i -> xxhash64({ngram}))))"
    )
    indexed_ngram = f"struct(concat_ws(' ', {ngram}) AS phrase, i)"
    sorted_ngrams = f"sort_array(transform({starts}, i -> {indexed_ngram}))"
    repeat_starts = """sort_array(filter(windows, (this, n) ->
        this.phrase = get(windows, n + 1).phrase OR this.phrase = get(windows, n - 1).phrase).i)"""
    new_word_counts = (
        f"transform(found, (i, n) -> least(i - get(found, n - 1), {REPEAT_WINDOW}))"
    )
    total = f"aggregate({new_word_counts}, 0, (so_far, more) -> so_far + more)"
    return f"""CASE
        WHEN size(words) <= {REPEAT_WINDOW} THEN 0
        WHEN {n_distinct_hashes} = size(words) - {REPEAT_WINDOW - 1} THEN 0
        ELSE {_sql_let("windows", sorted_ngrams, _sql_let("found", repeat_starts, total))} END"""
