from __future__ import annotations

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from starloom.functions import dates, money
from starloom.functions.keys import surrogate_key
from starloom.functions.numbers import band, parse_as, parse_numeric
from starloom.functions.text import match_form
from starloom.ingest.names import clean_name, table_name


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to values and returns {value: result}."""

    def evaluate(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return dict(
            zip(values, df.select(function(F.col("value"))).toArrow()[0].to_pylist())
        )

    return evaluate


def test_real_date_accepts_only_valid_iso_dates(apply):
    valid = ["2016-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        None,
        "",
        "2015-02-29",
        "0000-01-01",
        "2016",
        "2016-1-2",
        "2016-01-2 ",
        "2016-01-2T",
    ]
    invalid += [
        "2016-01-02\n",
        " 2016-01-02",
        "2016-01-02 10:00",
        "+2016-1-02",
        "２０１６-01-02",
    ]
    invalid += [
        "12016-1-02",
        "2016-1-02 ",
        "\t2016-1-02",
        "2016-1-2 1",
        "2016-13-01",
        "002016-1-2",
    ]
    expected = {
        **{text: date.fromisoformat(text) for text in valid},
        **dict.fromkeys(invalid),
    }
    assert apply(dates.real_date, list(expected)) == expected


def test_parse_date_accepts_additional_formats(apply):
    expected = {"3/14/2016": date(2016, 3, 14), "junk": dates.UNKNOWN_DATE}
    parse = partial(dates.parse_date_or_default, formats=["M/d/yyyy"])
    assert apply(parse, list(expected)) == expected


def test_age_is_calendar_year_difference(apply):
    expected = {date(2000, 12, 31): 18, date(2020, 1, 1): -2, dates.UNKNOWN_DATE: None}
    age = partial(dates.age_years, as_of=date(2018, 1, 1))
    assert apply(age, list(expected), "date") == expected


def test_to_money_rounds_decimal_representation_half_up(apply):
    rng = random.Random(3)
    values = [
        0.00005,
        -0.00005,
        1.00005,
        2.67455,
        0.1 + 0.2,
        999999999.9999,
        1e9,
        1e13,
        1e-300,
    ]
    values += [round(rng.uniform(-1, 1) * 10 ** (n % 11), n % 7) for n in range(2000)]
    expected = {
        v: Decimal(repr(v)).quantize(Decimal("0.0001"), ROUND_HALF_UP) for v in values
    }
    expected.update(dict.fromkeys([None, float("nan"), float("inf"), 1e300]))
    assert apply(money.to_money, list(expected), "double") == expected


@pytest.mark.parametrize(
    "kind, expected",
    [
        ("bigint", {" +7 ": 7, "-0": 0, "007": 7, "9223372036854775807": 2**63 - 1}),
        (
            "bigint",
            dict.fromkeys(
                ["9223372036854775808", "1.0", "\t1", "1\n", "1L", "٣", "-", ""]
            ),
        ),
        ("double", {"1.": 1.0, ".5": 0.5, " -1E3 ": -1000.0}),
        ("double", dict.fromkeys(["5F", "NaN", "Infinity", "0x1p3", ".", "1e", "1,5"])),
        (
            "boolean",
            {"TRUE": True, "fAlse": False, "Y": None, "1": None, " true": None},
        ),
    ],
)
def test_typed_parsing_is_strict(apply, kind, expected):
    assert apply(lambda col: parse_as(col, kind), list(expected)) == expected


def test_parse_numeric_accepts_currency_symbols_and_separators(apply):
    expected = {
        None: 0.0,
        "$45,000 ": 45000.0,
        "-1.50": -1.5,
        "": None,
        "1.": None,
        "+1": None,
    }
    assert apply(parse_numeric, list(expected)) == expected


def test_band_lower_bound_is_inclusive(apply):
    expected = {9.99: "low", 10.0: "high", None: None}
    assign_band = partial(band, bounds=[10], labels=["low", "high"])
    assert apply(assign_band, list(expected), "double") == expected


def test_match_form_lowercases_only_ascii(apply):
    expected = {" AnA ": "ana", "ÉVA": "Éva", "\tBo": "\tbo", "  ": None, None: None}
    assert apply(match_form, list(expected)) == expected


def test_column_and_table_names_are_normalized(apply):
    columns = {
        " Unit Price (USD) ": "Unit_Price_USD",
        "a-b/c\\d.e": "a_b_c_d_e",
        "\t(x) \n": "x",
    }
    assert apply(clean_name, list(columns)) == columns
    files = {
        "a/Shop_Sales 2015.csv": "Sales_2015",
        "Shop_Shop_x.csv": "Shop_x",
        "a.csv/b.c.csv": "b_c",
    }
    assert apply(table_name, list(files)) == files


def test_surrogate_key_respects_column_boundaries_and_order(spark):
    df = spark.createDataFrame(
        [(1, 23), (12, 3), (23, 1), (1, 23), (None, 1)], "a long, b long"
    )
    keys = [row[0] for row in df.select(surrogate_key(["a", "b"])).collect()]
    assert keys[0] == keys[3] and len(set(keys[:3])) == 3
    assert min(keys[:4]) >= 0 and keys[4] is None
