"""Boundary tests for the column expressions."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from forecourt import STANDARD, Programme
from forecourt.functions import money, periods, rules
from forecourt.functions.parsing import parse_number
from tests.builders import make_df

SALES_AND_OBJECTIVE_SCHEMA = "a decimal(28,2), b decimal(28,13)"


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function's result for each ``(*inputs, expected)`` case."""

    def assert_cases(column_fn, schema, cases):
        df = make_df(spark, [case[:-1] for case in cases], schema)
        results = [
            row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()
        ]
        assert [(*case[:-1], result) for case, result in zip(cases, results)] == cases

    return assert_cases


def test_tiers_change_exactly_at_their_thresholds(check):
    cases = [
        ("899.99", "1000", "Tier 1"),
        ("900.00", "1000", "Tier 2"),
        ("999.99", "1000", "Tier 2"),
        ("1000.00", "1000", "Tier 3"),
        ("1250.00", "1000", "Tier 3"),
        ("1250.01", "1000", "Tier 4"),
        ("900.00", "1000.0000000000001", "Tier 1"),
        ("1000.00", "1000.0000000000001", "Tier 2"),
        ("1250.00", "999.9999999999999", "Tier 4"),
        ("0", "0", "Tier 3"),
        (None, "1000", "Tier 4"),
        ("1", None, "Tier 4"),
    ]
    check(rules.attainment_tier, SALES_AND_OBJECTIVE_SCHEMA, cases)


def test_commission_applies_cumulative_rates_at_full_precision(check):
    cases = [
        ("899.99", "1000", 0),
        ("900.00", "1000", 45),
        ("999.99", "1000", Decimal("49.9995")),
        ("1000.00", "1000", 50),
        ("1250.00", "1000", Decimal("77.5")),
        ("1250.01", "1000", Decimal("77.5018")),
        ("2000.00", "1000.0000000000001", Decimal("212.49999999999998525")),
        (
            "100000000000000000000",
            "0.0000000000001",
            Decimal("17999999999999999999.99999999999998525"),
        ),
        (None, "1000", None),
        ("1", None, None),
    ]
    check(rules.commission, SALES_AND_OBJECTIVE_SCHEMA, cases)


def test_commission_uses_custom_programme(check):
    programme = Programme(
        entry_threshold=0.5, stretch_threshold=2, base_rate=0.045, stretch_rate=0.1
    )
    cases = [
        ("499", "1000", 0),
        ("500", "1000", Decimal("22.5")),
        ("3000", "1000", 135 + 120 + 100),
    ]
    check(
        partial(rules.commission, programme=programme),
        SALES_AND_OBJECTIVE_SCHEMA,
        cases,
    )


def test_total_payout_is_exact_and_propagates_nulls(check):
    cases = [
        ("0.00000000000000001", 300, Decimal("550.00000000000000001")),
        (None, 300, None),
        ("1", None, None),
    ]
    check(
        lambda a, b: rules.total_payout(a, b, lit(250)),
        "a decimal(38,17), b bigint",
        cases,
    )


def test_tire_steps_are_inclusive_and_not_cumulative(check):
    cases = [
        (9, 20, 0),
        (10, 20, 100),
        (20, 20, 150),
        (30, 20, 250),
        (None, 20, 0),
        (25, None, 100),
        (5, 4, 150),
    ]
    check(
        lambda a, b: rules.tire_step_amount(a, [lit(10), b, lit(30)]),
        "a bigint, b int",
        cases,
    )


def test_above_peers_threshold_is_exclusive(check):
    cases = [
        (45, 100, 2, False),
        (46, 100, 2, True),
        (None, 100, 2, False),
        (1, None, None, False),
    ]
    check(
        partial(rules.above_peers, share=Decimal("0.9")),
        "a bigint, b bigint, c bigint",
        cases,
    )


def test_growth_and_relative_index_handle_zero_and_null_divisors(check):
    growth_cases = [
        (150, 100, 0.5),
        (5, 0, 0.0),
        (5, None, 0.0),
        (None, 0, 0.0),
        (None, 5, None),
        (-1, -2, -0.5),
    ]
    check(rules.growth, "a decimal(28,2), b decimal(28,2)", growth_cases)
    index_cases = [
        (-0.5, -0.25, 2.0),
        (0.5, 0.0, 0.0),
        (0.5, None, 0.0),
        (None, 0.5, None),
    ]
    check(rules.relative_index, "a double, b double", index_cases)
    check(
        lambda a, b: rules.relative_index(a, b).cast("string"),
        "a double, b double",
        [(0.0, -1.0, "0.0")],
    )


def test_is_tire_matches_case_insensitive_literal_substring(check):
    check(
        rules.is_tire,
        "a string",
        [("Winter TIRES", True), ("Attires", True), ("Tire Care", False), (None, None)],
    )
    is_tire_with_custom_marker = partial(
        rules.is_tire, programme=Programme(tire_marker="a.b c")
    )
    check(is_tire_with_custom_marker, "a string", [("A.B C", True), ("axb c", False)])


def test_parse_number(check):
    well_formed = {
        "7": 7,
        " +7. ": 7,
        ".61": Decimal("0.61"),
        "-1.5E3": -1500,
        "0.00000000000005": Decimal("1e-13"),
        "-0.00000000000005": Decimal("-1e-13"),
        "0e999": 0,
        "1e-99999999999": 0,
        "999999999999999": 999999999999999,
    }
    malformed = [
        "",
        " ",
        ".",
        "e5",
        "1e",
        "TBD",
        "12,500.00",
        "61%",
        "7\t",
        "7\n",
        "١٢",
        "NaN",
        "1e15",
        "1e999",
        None,
    ]
    check(
        parse_number,
        "a string",
        [*well_formed.items(), *((text, None) for text in malformed)],
    )


def test_parse_month_strings(check):
    april = date(2023, 4, 1)
    malformed = [
        "2023-04",
        " 202304",
        "202304\n",
        "202313",
        "202300",
        "000004",
        "20234",
        "",
        None,
    ]
    check(
        periods.parse_year_month,
        "a string",
        [("202304", april), *((text, None) for text in malformed)],
    )

    well_formed = ["04 2023", "4 2023", " 04/2023 ", "04 - 2023"]
    malformed = [
        "13 2023",
        "0 2023",
        "042023",
        "Q2 2023",
        "04 23",
        "04 0000",
        "04 2023\t",
        "004 2023",
        "",
        None,
    ]
    cases = [(text, april) for text in well_formed] + [
        (text, None) for text in malformed
    ]
    check(periods.parse_month_year, "a string", cases)


def test_month_labels_round_trip(check):
    check(
        periods.month_label, "a date", [("2024-02-29", "2024 February"), (None, None)]
    )
    check(
        periods.parse_month_label,
        "a string",
        [("2024 February", date(2024, 2, 1)), ("2024-02", None)],
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_month_closes_at_start_of_closing_day(check, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    cases = [
        ("2023-12-01", "2024-01-10 23:59:59.999999", True),
        ("2023-12-31", "2024-01-11 00:00:00", False),
        (None, "2024-01-01 00:00:00", None),
    ]
    check(
        lambda *_: periods.arrived_on_time(11),
        "calendardate date, received_at timestamp_ntz",
        cases,
    )


def test_integer_division_of_high_precision_decimals(check):
    schema = "a decimal(38,0), b decimal(38,0)"
    check(money.whole_quotient, schema, [(10**36 - 1, 10**18, 10**18 - 1), (7, 2, 3)])
    check(
        money.rounded_quotient,
        schema,
        [(5, 2, 3), (-5, 2, -3), (4, 3, 1), (-4, 3, -1), (0, 9, 0)],
    )


def test_sum_value_avoids_64_bit_overflow_and_ignores_nulls(spark):
    values = ["9999999999999999.99"] * 50 + ["-0.01", "-1234567890123.45", None]
    df = make_df(spark, [(value,) for value in values], "value decimal(18,2)")
    sums_df = df.agg(
        *map(money.sum_value, [1, 3, lit(None)]), money.sum_value_where(lit(False))
    )
    expected = sum(Decimal(value) for value in values if value)
    assert tuple(sums_df.first()) == (expected, expected * 3, None, 0)


def test_programme_from_toml_preserves_decimal_precision():
    programme = Programme.from_toml(
        'nation = "Ruritania"\nbase_rate = 0.04\ntire_steps = [1, 2, 3]'
    )
    assert programme == replace(
        STANDARD, nation="Ruritania", base_rate=Decimal("0.04"), tire_steps=(1, 2, 3)
    )


@pytest.mark.parametrize(
    "terms",
    [
        {"entry_threshold": 1.1},
        {"tire_steps": (1, 2)},
        {"closing_day": 31},
        {"top_tire_rate": 2.5},
    ],
)
def test_programme_rejects_invalid_terms(terms):
    with pytest.raises(ValueError):
        Programme(**terms)
