import math
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, struct

from halfstar.functions import calendar, catalogue, stars
from halfstar.functions.json import json_integer
from halfstar.functions.sql import double
from halfstar.functions.sql import double
from tests.support import SCALE


def evaluate(spark, expression, data_type, inputs):
    """Evaluate the expression with each input as column ``x`` and return a mapping of input to result."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return dict(zip(inputs, (row[0] for row in df.select(expression).collect())))


def to_epoch_seconds(text):
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())


def test_only_ratings_on_half_star_scale_are_valid(spark):
    expected = dict.fromkeys(SCALE, True) | dict.fromkeys(
        [None, math.nan, math.inf, 0.0, 0.25, 3.7, 5.5], False
    )
    assert evaluate(spark, stars.is_valid_rating("x"), "double", expected) == expected


def test_clip_to_scale_preserves_nulls(spark):
    expected = {-1.0: 0.5, 3.3: 3.3, 7.0: 5.0, None: None}
    assert (
        evaluate(spark, stars.clip_to_scale(col("x")), "double", expected) == expected
    )


def test_review_periods_use_utc_and_weeks_start_on_january_first(spark):
    expected = {
        0: (1970, 1, 0),
        to_epoch_seconds("2005-01-01 00:00:00"): (2005, 1, 0),
        to_epoch_seconds("2008-12-31 23:59:59"): (2008, 53, 23),
        to_epoch_seconds("2009-01-07 23:59:59"): (2009, 1, 23),
        to_epoch_seconds("2009-01-08 00:00:00"): (2009, 2, 0),
        9_999_999_999: (2286, 47, 17),
        None: (None, None, None),
    }
    assert (
        evaluate(
            spark, struct(*calendar.review_periods("x").values()), "bigint", expected
        )
        == expected
    )


def test_release_year_extracts_four_ascii_digits_before_last_character(spark):
    without_year = [
        "T (1995) ",
        "T (199d)",
        "T (+199)",
        "T ( 199)",
        "T (１９９５)",
        "995)",
        "1995",
        "",
        None,
    ]
    expected = {"T (1995)": 1995, "1995)": 1995, "T 0042😀": 42} | dict.fromkeys(
        without_year
    )
    assert evaluate(spark, catalogue.release_year("x"), "string", expected) == expected


def test_series_name_strips_year_subtitle_and_one_sequel_number(spark):
    expected = {
        "Weir (2001)": "Weir",
        "Weir III: Tide: Out (2001)": "Weir",
        "Weir 2 3 (2001)": "Weir 2",
        "Weir 10 (2001)": "Weir 10",
        "Weir 2": None,
        "Weir (2001)\n": None,
    }
    assert evaluate(spark, catalogue.series_name("x"), "string", expected) == expected


def test_explode_genres_emits_one_row_per_token(spark):
    df = spark.createDataFrame(
        [("A|B",), ("A|A",), ("A|",), ("",), (None,)], "genres string"
    )
    tokens = [row[0] for row in df.select(catalogue.explode_genres()).collect()]
    assert tokens == ["A", "B", "A", "A", "A", "", "", None]


def test_json_integer_is_strict(spark):
    # The malformed JSON strings are synthetic test data.
    invalid_inputs = [
        '{"k": "5"}',
        '{"k": 5.0}',
        '{"k": 5} tail',
        '{"k": 5}]',
        "{'k': 5}",
        '[{"k": 5}]',
        "",
        None,
    ]
    expected = {
        '{"k": 5}': 5,
        ' {"a": {"k": 1}, "k": -5000000000} ': -5_000_000_000,
    } | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, json_integer("x", "k"), "string", expected) == expected


def test_double_literals_round_trip_through_sql(spark):
    values = [0.1, -3.5235321952462417, 1e-300, 5, None]
    assert list(spark.range(1).selectExpr(*map(double, values)).first()) == values


@pytest.mark.parametrize("value", [None, 0.1 + 0.2, -1e-300, 1e22, -math.inf, math.nan])
def test_double_literal_preserves_exact_value(spark, value):
    assert repr(spark.sql(f"SELECT {double(value)}").first()[0]) == repr(value)
