"""Tests for column expressions."""

import math
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from creaseline.functions import arithmetic, cricket, dates, keys, names, parsing
from tests.compare import rows_of


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression on column ``x`` against an input-to-output dict."""

    def assert_expression(expression, data_type, expected):
        df = spark.createDataFrame([(value,) for value in expected], f"x {data_type}")
        assert dict(rows_of(df.select("x", expression))) == expected

    return assert_expression


def test_ratio_rounds_half_away_from_zero(spark):
    pairs = spark.range(40_000).selectExpr("id % 200 - 100 AS n", "id DIV 200 + 1 AS d")
    for n, d, result in rows_of(pairs.select("n", "d", arithmetic.ratio("n", "d"))):
        hundredths = math.floor(Fraction(100 * abs(n), d) + Fraction(1, 2))
        assert result == math.copysign(hundredths / 100, n)


def test_ratio_is_null_for_zero_or_null_denominator(check):
    check(arithmetic.ratio("23", "x"), "BIGINT", {40: 0.58, 0: None, None: None})


def test_bucketize_uses_strict_bounds(check):
    expected = {144: "low", 145: "mid", 175: "mid", 176: "high", None: "mid"}
    check(
        arithmetic.bucketize("x", "145", "175", ("low", "mid", "high")), "INT", expected
    )


def test_parse_season_year_uses_year_before_slash(check):
    valid = {"2009": 2009, "2009/10": 2009, " 2009 /10": 2009}
    invalid = dict.fromkeys(["TBC", "20.5", "/10", "", None])
    check(parsing.parse_season_year("x"), "STRING", valid | invalid)


def test_parse_integer_preserves_precision(check):
    valid = {"4": 4, "4.0": 4, "-3.00": -3, "0": 0, f"{2**53 + 1}.0": 2**53 + 1}
    invalid = dict.fromkeys(["1.5", "four", "1e2", "4b", "9" * 20, "", None])
    check(parsing.parse_integer(col("x")), "STRING", valid | invalid)


def test_parse_date_accepts_only_valid_iso_dates_by_default(check):
    invalid = dict.fromkeys(
        ["2021-02-30", "2021-2-3", "2021", "2021-02-03 10:00", None]
    )
    check(
        parsing.parse_date("x"), "STRING", {"2020-02-29": date(2020, 2, 29)} | invalid
    )


def test_parse_date_accepts_custom_pattern(check):
    expected = {"18/4/2008": date(2008, 4, 18), "2008-04-18": None}
    check(parsing.parse_date("x", "d/M/yyyy"), "STRING", expected)


def test_date_parsing_uses_first_matching_pattern_and_flags_ambiguity(check):
    patterns = ["MM/dd/yyyy", "dd/MM/yyyy", "d MMM yyyy"]
    expected = {
        "03/04/2019": date(2019, 3, 4),
        "13/04/2019": date(2019, 4, 13),
        "04/04/2019": date(2019, 4, 4),
        "7 Sep 2019": date(2019, 9, 7),
        "TBC": None,
    }
    check(parsing.parse_date("x", patterns), "STRING", expected)
    ambiguous = {text: text == "03/04/2019" for text in expected}
    check(parsing.is_ambiguous_date("x", patterns), "STRING", ambiguous)


def test_phases_change_at_overs_6_and_15(check):
    expected = {
        0: "Powerplay",
        5: "Powerplay",
        6: "Middle",
        14: "Middle",
        15: "Death",
        None: None,
    }
    check(cricket.phase("x"), "INT", expected)


def test_balls_to_overs_returns_decimal_fraction(check):
    check(cricket.balls_to_overs("x"), "INT", {119: 19.8, 120: 20.0, 1: 0.2})


def test_run_outs_are_not_credited_to_bowler(check):
    expected = {"LBW": True, "caught and bowled": True, "run out": False, None: False}
    check(cricket.credited_to_bowler("x"), "STRING", expected)


def test_date_attributes(spark):
    result = spark.sql("SELECT DATE '2008-04-19' AS x").select(
        *dates.date_attributes("x")
    )
    assert rows_of(result) == [(5, "Saturday", 19, 4, "April", 2, 2008, 2008, True)]


def test_cutoff_date_starts_next_period(check):
    cutoffs = [date(2023, 7, 1), date(2024, 7, 1)]
    check(
        dates.period_number("x", cutoffs),
        "DATE",
        {date(2023, 6, 30): 1, cutoffs[0]: 2, cutoffs[1]: 3},
    )


def test_surrogate_key_is_null_for_null_or_unknown_member(check):
    has_key = keys.surrogate_key("x", known="x != 'Sub'").isNotNull()
    check(has_key, "STRING", {"Ash": True, "Sub": False, None: False})


def test_normalize_name_ignores_case_dots_spaces_and_unicode_form(check):
    composed = "aren\N{LATIN SMALL LETTER E WITH ACUTE}"
    expected = {
        "A. Rene\N{COMBINING ACUTE ACCENT}": composed,
        composed.upper(): composed,
        ". ": "",
    }
    check(names.normalize_name("x"), "STRING", expected)
