"""Tests comparing column expressions with hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import desc

from starlot.functions import dates, numbers, text
from starlot.functions.rules import violated_rule_names, sales_rules
from starlot.functions.sales import silver_columns
from tests.support import create_df, make_sale, sales


def apply_to_values(spark, function, values) -> dict:
    df = create_df(spark, "value string", [(value,) for value in values])
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.trimmed, {" a  b ": "a  b", "\ta": "\ta", "  ": None, None: None}),
        (text.squeezed, {"\ta \r\n b\xa0": "a b", "\xa0": None, "a\x0bb": "a\x0bb"}),
        (text.is_blank, {None: True, "": True, "  ": True, "\t": False}),
        (text.name_key, {" ÖL  Cars": "öl cars", " ": None}),
        (
            numbers.parse_amount,
            {
                " 1,803,838.29 ": Decimal("1803838.29"),
                "-0.005": Decimal("-0.01"),
                "0." + "4" * 60: Decimal("0.44"),
                "0" * 60 + "1": Decimal("1.00"),
                "9999999999999999.995": None,
                "12,34": None,
                "1.2e6": None,
                "7\n": None,
            },
        ),
        (
            numbers.parse_count,
            {"002": 2, "-2147483648": -(2**31), "2147483648": None, "+1": None},
        ),
        (
            dates.parse_date,
            {
                "2024-03-08": date(2024, 3, 8),
                " 08/03/2024": date(2024, 3, 8),
                "20240308": date(2024, 3, 8),
                "08-mAr-2024": date(2024, 3, 8),
                "2023-02-29": None,
                "1899-12-31": None,
                "2024-3-8": None,
            },
        ),
        (
            dates.parse_utc_time,
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-03-10T02:30:00+05:30": datetime(2024, 3, 9, 21, 0),
                "2024-03-10T02:30:00-00:30": datetime(2024, 3, 10, 3, 0),
                "2024-03-10T02:30:00+18:01": None,
                "2024-03-10T02:30:00": None,
                "2024-03-10 23:59:60": None,
            },
        ),
        (
            dates.date_code_number,
            {"DT02816": 2816, "DT": None, "dt1": None, "DT1234567890": None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_function(spark, function, expected):
    assert apply_to_values(spark, function, expected) == expected


def test_case_conversion_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert apply_to_values(spark, text.upper, ["größe i"]) == {
            "größe i": "GRÖSSE I"
        }
        assert apply_to_values(spark, text.lower, ["ÉI"]) == {"ÉI": "éi"}
    finally:
        locale.setDefault(original_locale)


def test_silver_columns(spark):
    cases = {
        ("Van-M1", 7, 2): ("Van", "M1", 3.5),
        ("a-b-c", -6, 3): ("a", "b", -2.0),
        ("solo", 7, 0): ("solo", None, None),
        ("-", None, 1): ("", "", None),
        ("", 0, 1): ("", None, 0.0),
        (None, 7, None): (None, None, None),
    }
    df = create_df(spark, "model_id string, revenue int, units_sold int", cases)
    assert {
        row[:3]: row[3:] for row in df.withColumns(silver_columns()).collect()
    } == cases


def test_sales_rules_report_all_violations(spark):
    df = sales(
        spark,
        make_sale(1),
        make_sale(2, model_id=None, units_sold=0),
        make_sale(3, model_id=" ", revenue=None),
        make_sale(4, sale_day=30, sale_month=2),
        make_sale(5, sale_day=2),
    )
    assert dict(
        df.select("sale_ref", violated_rule_names(sales_rules())).collect()
    ) == {
        1: "",
        2: "missing_id,bad_units",
        3: "missing_id,bad_revenue,bad_model",
        4: "bad_date",
        5: "future_date",
    }


def test_growth_rate_requires_positive_baseline(spark):
    df = create_df(
        spark, "now bigint, before bigint", [(15, 10), (5, 0), (5, -1), (5, None)]
    )
    growth_df = df.select("before", numbers.growth_rate("now", "before")).orderBy(
        desc("before")
    )
    assert [value for _, value in growth_df.collect()] == [0.5, None, None, None]
