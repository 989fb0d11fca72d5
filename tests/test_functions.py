"""Edge case tests for the column expression helpers."""

import math
import unicodedata
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit

from cratewise.functions import numbers, text
from cratewise.functions.columns import literal
from cratewise.functions.dates import Period, date_literal, elapsed_years, week_start
from cratewise.functions.draws import RandomColumns
from cratewise.functions.geo import great_circle_km
from cratewise.functions.lookups import (
    cyclic_array_lookup,
    map_keys_with_extras,
    list_lookup,
    map_lookup,
)


def evaluate_expression(spark, values, data_type, expression):
    """Load ``values`` into a column named ``value``, evaluate the expression and collect the results."""
    df = spark.range(1).select(
        explode(literal(values, f"array<{data_type}>")).alias("value")
    )
    return [row[0] for row in df.select(expression).collect()]


def test_round_half_even_rounds_ties_to_even(spark):
    assert evaluate_expression(
        spark, [0.5, 1.5, 2.5, -2.5, None], "double", numbers.round_half_even("value")
    ) == [
        0,
        2,
        2,
        -2,
        None,
    ]
    assert evaluate_expression(
        spark, [0.125, 0.375], "double", numbers.round_half_even("value", 2)
    ) == [0.12, 0.38]


def test_truncate_rounds_toward_zero(spark):
    assert evaluate_expression(
        spark, [2.7, -2.7, None], "double", numbers.truncate("value")
    ) == [2, -2, None]


def test_clamp_preserves_null_and_nan(spark):
    values = [-1, 0.5, 2, None, math.nan]
    *clamped, nan_result = evaluate_expression(
        spark, values, "double", numbers.clamp("value", 0, 1)
    )
    assert clamped == [0, 0.5, 1, None] and math.isnan(nan_result)


def test_integer_percent_rounds_half_up(spark):
    df = spark.createDataFrame(
        [(1, 8), (0, 8), (3, 0), (9, 8), (1, 3)], "done long, steps long"
    )
    percentages = df.select(numbers.integer_percent("done", "steps")).collect()
    assert [row[0] for row in percentages] == [13, 0, 0, 113, 33]


def test_sum_money_is_independent_of_row_order(spark):
    amounts = [2.0**53, *[1.0] * 1000, -4097.0, -1.0, None]
    for ordered in (amounts, amounts[::-1]):
        assert evaluate_expression(
            spark, ordered, "double", numbers.sum_money("value")
        ) == [2**53 + 1000 - 4098]
    assert evaluate_expression(spark, [None], "double", numbers.sum_money("value")) == [
        0
    ]


def test_ids_are_zero_padded_without_truncation(spark):
    id_expr = text.format_id("PUR", text.zero_pad("value", 4))
    assert evaluate_expression(spark, [7, 123456, None], "long", id_expr) == [
        "PUR-0007",
        "PUR-123456",
        None,
    ]


def test_match_ignore_case_allows_only_case_differences(spark):
    raw_values = [
        "mega-cd",
        "TÉ",
        "Té",
        " té",
        unicodedata.normalize("NFD", "Té"),
        None,
    ]
    match_expr = text.match_ignore_case("value", ["Mega-CD", "Té"])
    assert evaluate_expression(spark, raw_values, "string", match_expr) == [
        "Mega-CD",
        "Té",
        "Té",
        None,
        None,
        None,
    ]


def test_normalize_spelling_composes_accents_in_any_order_without_adding_any(spark):
    circumflex = "\N{COMBINING CIRCUMFLEX ACCENT}"
    dot_below = "\N{COMBINING DOT BELOW}"
    variants = [
        f" VIE{circumflex}{dot_below}T ",
        f"vie{dot_below}{circumflex}t",
        f"viê{dot_below}t",
    ]
    normalized = evaluate_expression(
        spark,
        [*variants, "Viêt", "Viet"],
        "string",
        text.normalize_spelling("value", ["Việt"]),
    )
    assert normalized == ["Việt", "Việt", "Việt", None, None]


def test_map_lookup_returns_default_or_raises_on_missing_key(spark):
    with_default = map_lookup("value", {"a": 1}, "int", default=120)
    assert evaluate_expression(spark, ["a", "A", None], "string", with_default) == [
        1,
        120,
        120,
    ]
    with pytest.raises(PySparkException, match="no entry for key A"):
        evaluate_expression(
            spark,
            ["a", "A"],
            "string",
            map_lookup("value", {"a": 1}, "int", strict=True),
        )


def test_list_lookups_support_direct_and_cyclic_indexing(spark):
    assert evaluate_expression(
        spark, [0, 2, None], "long", list_lookup("value", "ab", "string")
    ) == ["a", None, None]
    cyclic_expr = cyclic_array_lookup(lit(["a", "b", "c"]), "value")
    assert evaluate_expression(spark, [0, 4, 2**40], "long", cyclic_expr) == [
        "a",
        "b",
        "b",
    ]
    assert evaluate_expression(
        spark, [{"x": 1}], "map<string,int>", map_keys_with_extras("value", "ALL")
    ) == [["x", "ALL"]]


def test_period_bounds_are_inclusive(spark):
    period = Period(date(2024, 2, 28), date(2024, 3, 1))
    assert (
        period.days
        == len(evaluate_expression(spark, [0], "int", period.each_day()))
        == 3
    )
    assert Period.after(date(2024, 2, 27), 3) == period
    with pytest.raises(ValueError, match="before its start"):
        Period(period.end, period.start)


def test_weeks_start_on_monday_and_years_have_365_days(spark):
    sunday = date(2026, 4, 12)
    monday = date(2026, 4, 13)
    assert evaluate_expression(
        spark, [sunday, monday], "date", week_start("value")
    ) == [date(2026, 4, 6), monday]
    age = elapsed_years(date_literal(date(2024, 1, 1)), "value")
    assert evaluate_expression(spark, [date(2024, 12, 31)], "date", age) == [1.0]


def test_great_circle_distance_handles_antimeridian(spark):
    distance = great_circle_km(lit(0.0), lit(179.5), lit(0.0), col("value"))
    km_per_degree = math.pi * 6371 / 180
    assert evaluate_expression(
        spark, [-179.5, -0.5], "double", distance
    ) == pytest.approx([km_per_degree, 180 * km_per_degree])


def test_random_choice_rejects_empty_values_and_negative_weights():
    rng = RandomColumns(1, "test", ["id"])
    with pytest.raises(ValueError, match="no values"):
        rng.choice("tag", [])
    with pytest.raises(ValueError, match="weights"):
        rng.weighted_choice("tag", {"a": 1, "b": -0.5})
