"""Tests for month, numeric and critical value functions."""

import math
import random
import re
from datetime import date

import pytest

from loantide import Settings
from loantide.functions import months
from loantide.functions.critical_values import (
    normal_critical_value,
    student_critical_value,
)
from loantide.functions.numbers import ratio_to_index, money_sum, parse_number
from tests.helpers import make_df, month, collect_tuples


def evaluate(spark, sql_type, values, expression):
    df = make_df(spark, f"place int, x {sql_type}", enumerate(values))
    return [
        value
        for _, value in collect_tuples(df.select("place", expression.alias("value")))
    ]


def random_texts(alphabet, lengths, count=20_000):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)]


def test_month_start_accepts_only_six_digit_keys_in_range(spark):
    keys = [str(number) for number in range(189_800, 210_200)] + random_texts(
        "0011229 +-.\n\x00２", [5, 6, 6, 6, 7]
    )
    key_pattern = re.compile("(19|20)[0-9]{2}(0[1-9]|1[0-2])")
    expected = [month(int(key)) if key_pattern.fullmatch(key) else None for key in keys]
    assert evaluate(spark, "string", [*keys, None], months.month_start("x")) == [
        *expected,
        None,
    ]


def test_month_start_parses_integer_keys(spark):
    actual = evaluate(
        spark, "int", [201703, 201713, 20173, -20173, 2017031], months.month_start("x")
    )
    assert actual == [month(201703), None, None, None, None]


def test_filter_month_range_is_inclusive(spark):
    keys_df = make_df(
        spark,
        "key string",
        [("201702",), ("201703",), ("201713",), ("201801",), ("201802",)],
    )
    filtered_df = months.filter_month_range(
        keys_df, "key", month(201703), month(201801)
    )
    assert collect_tuples(filtered_df) == [
        ("201703", month(201703)),
        ("201801", month(201801)),
    ]


def test_month_key_and_number_round_trip(spark):
    dates = [date(1900, 1, 31), date(2019, 12, 1)]
    assert evaluate(spark, "date", dates, months.month_key("x")) == ["190001", "201912"]
    month_numbers = evaluate(spark, "date", dates, months.month_number("x"))
    assert month_numbers == [months.to_month_number(day) for day in dates]
    assert evaluate(spark, "int", month_numbers, months.month_from_number("x")) == [
        month(190001),
        month(201912),
    ]


def test_months_on_book_ignores_day_of_month(spark):
    rows = [(month(200703), date(2006, 12, 31)), (month(200703), date(2007, 4, 1))]
    loans_df = make_df(spark, "month date, orig_date date", rows)
    assert collect_tuples(
        loans_df.select(months.months_on_book("month", "orig_date").alias("mob"))
    ) == [(-1,), (3,)]


def test_month_arithmetic_crosses_year_boundaries():
    assert months.shift_month(month(202002), -14) == month(201812)
    assert months.month_range(month(201911), month(202001)) == [
        month(201911),
        month(201912),
        month(202001),
    ]


def test_settings_require_first_day_of_month():
    with pytest.raises(ValueError, match="as_of"):
        Settings(as_of=date(2020, 2, 29))


def test_parse_number_accepts_only_finite_decimals(spark):
    texts = ["NaN", "Infinity", "1e999", "1,204.5", "98.1p", "1.5d", "0x1p3", "", " 7 "]
    texts += random_texts("019 +-.eEd\t", range(7))
    decimal_pattern = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
    numbers = [
        float(text) if decimal_pattern.fullmatch(text.strip(" ")) else math.nan
        for text in texts
    ]
    expected = [number if math.isfinite(number) else None for number in numbers]
    assert evaluate(spark, "string", texts, parse_number("x")) == expected


def test_money_sum_avoids_64_bit_overflow(spark):
    amounts_df = make_df(spark, "x long", [(2**62,)] * 4)
    assert amounts_df.select(money_sum("x", unit=1)).first()[0] == 2.0**64


def test_money_sum_is_order_independent_beyond_double_precision(spark):
    amounts = [2**60, *[1] * 1000, -(2**60), -3]
    for permutation in (amounts, amounts[::-1], sorted(amounts, key=abs)):
        df = make_df(
            spark,
            "x long, y long",
            [*((amount, amount) for amount in permutation), (5, None)],
        ).coalesce(1)
        totals_df = df.select(
            money_sum("x", unit=1), money_sum("x", "y", times="16", unit=None)
        )
        assert tuple(totals_df.first()) == (1002, 997 * 32)


def test_ratio_to_index_rounds_half_to_even(spark):
    assert evaluate(spark, "double", [1.0625, 1.1875, None], ratio_to_index("x")) == [
        106.2,
        118.8,
        None,
    ]


@pytest.mark.parametrize(
    ("confidence", "degrees", "expected"),
    [
        (0.9, 4, 2.131846786326649),
        (0.95, 1, 12.706204736174698),
        (0.95, 2, 4.302652729749464),
        (0.99, 9, 3.249835541592126),
    ],
)
def test_student_critical_values(confidence, degrees, expected):
    assert student_critical_value(confidence, degrees) == pytest.approx(
        expected, rel=1e-12
    )


def test_normal_critical_value():
    assert normal_critical_value(0.95) == pytest.approx(1.959963984540054, rel=1e-14)
