"""Tests for the text, numeric and timestamp column functions. Malformed inputs are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.functions import numbers, text, times
from tests.support import frame

NO_BREAK = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"


@pytest.fixture
def check(spark):
    """Assert that a single-column function maps each input in ``cases`` to its expected value."""

    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        df = frame(spark, f"value {input_type}", [(value,) for value in cases])
        assert dict(df.select("value", column_fn("value")).collect()) == cases

    return assert_cases


def test_tidy_trims_unicode_whitespace_and_preserves_accents(check):
    check(
        text.tidy,
        {
            "\tSP\n": "sp",
            f"{NO_BREAK}São  Paulo{EM_SPACE}": "são  paulo",
            " ": "",
            None: None,
        },
    )


def test_zero_pad_does_not_truncate(check):
    cases = {
        "123": "00123",
        "1234567": "1234567",
        "": "00000",
        " 1": "000 1",
        None: None,
    }
    check(lambda col_name: text.zero_pad(col_name, 5), cases)


def test_to_number_accepts_only_finite_decimal_numbers(check):
    valid_cases = {
        "29.90": 29.9,
        f" +1.{NO_BREAK}": 1.0,
        ".5": 0.5,
        "-12e-1": -1.2,
        "7\n": 7.0,
    }
    invalid_inputs = [
        "12,90",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
        "1 2",
        "",
        ".",
        "1e",
        "٣",
        None,
    ]
    check(numbers.to_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_to_integer_rejects_fractions_and_overflow(check):
    check(
        numbers.to_integer,
        {"3": 3, "3.0": 3, "30e-1": 3, "3.5": None, "2147483648": None, "x": None},
    )


def test_to_amount_rounds_exact_decimal_value(check):
    cases = {
        "19.995": "20.00",
        "-19.995": "-20.00",
        "1.005": "1.01",
        "0.004999999999999999999999": "0.00",
        "12079e-2": "120.79",
        "1e-99999999": "0.00",
        "0e400": "0.00",
        "99999999.994": "99999999.99",
    }
    overflow_or_invalid = dict.fromkeys(["99999999.995", "1e300", "free", None])
    check(
        numbers.to_amount,
        {key: Decimal(value) for key, value in cases.items()} | overflow_or_invalid,
    )


def test_to_amount_distinguishes_unparseable_input_from_overflow(check):
    check(
        lambda col_name: numbers.to_amount(col_name, unreadable=0),
        {"free": 0, None: 0, "1e999": 0, "1e9": None},
    )


def test_round_half_even_uses_scaled_double(check):
    cases = {0.03125: 0.0312, 0.00015: 0.0001, 0.09375: 0.0938}
    check(lambda col_name: numbers.round_half_even(F.col(col_name), 4), cases, "double")


def test_percentages_round_exact_ties_to_even(check):
    cases = {4000: 0.02, 800: 0.12, 3: 33.33, 0: None}
    check(lambda col_name: numbers.percentage(F.lit(1), F.col(col_name)), cases, "long")


def test_exact_ratio_rounds_only_once(check):
    cases = {20001: Decimal("0.00"), 20000: Decimal("0.01"), 0: None}
    check(
        lambda col_name: numbers.exact_ratio(
            F.lit(100), F.col(col_name), "decimal(10,2)"
        ),
        cases,
        "long",
    )


def test_to_timestamp_requires_strict_iso_format(check):
    valid_cases = {
        "2021-01-20": datetime(2021, 1, 20),
        " 2024-03-10T02:30:00.25\n": datetime(2024, 3, 10, 2, 30, 0, 250000),
        "1678-01-01 00:00:00": datetime(1678, 1, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    invalid_inputs = [
        *(
            "2021-02-30 00:00:00",
            "2021-01-20 24:00:00",
            "2021-01-20 10:00",
            "20/01/2021",
            "2021",
        ),
        *(
            "1677-12-31",
            "2262-01-01",
            "2021-01-20 10:00:00Z",
            "2021-01-20 10:00:00.1234567",
            "today",
        ),
    ]
    check(times.to_timestamp, valid_cases | dict.fromkeys(invalid_inputs))


def test_time_arithmetic_ignores_dst_transitions(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 7)
    check(times.hour_of, {dst_gap_time: datetime(2024, 3, 10, 2)}, "timestamp_ntz")
    check(
        lambda col_name: times.from_event_time(times.to_event_time(col_name)),
        {dst_gap_time: dst_gap_time},
        "timestamp_ntz",
    )
    check(
        lambda col_name: times.seconds_between(
            times.timestamp_ntz_literal(datetime(2024, 3, 10)), F.col(col_name)
        ),
        {datetime(2024, 3, 11): 86400},
        "timestamp_ntz",
    )
