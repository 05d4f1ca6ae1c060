"""Test column expressions on boundary values and edge cases."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pigeonhole.functions import mail, nesting, rules, text, times
from pigeonhole.functions.numbers import floor_div
from pigeonhole.plans.mail import RETENTION
from tests.support import make_df


@pytest.fixture
def check(spark):
    """Provide a function that asserts the result of an expression on column `x` for each input."""

    def assert_expression(data_type: str, expression, expected: dict) -> None:
        df = make_df(spark, f"x {data_type}", [(value,) for value in expected])
        assert dict(df.select("x", expression).collect()) == expected

    return assert_expression


def test_flag_is_true_only_for_1(check):
    check(
        "int", nesting.flag("x"), {1: True, 0: False, 2: False, -1: False, None: False}
    )


def test_zero_pad_keeps_rightmost_digits_of_long_numbers(check):
    check("bigint", text.zero_pad(F.col("x"), 6), {42: "000042", 1234567: "234567"})


def test_extract_digits_keeps_only_ascii_digits(check):
    check("string", text.extract_digits("x"), {"012-34": "01234", "٣": "", None: None})


def test_normalize_text_trims_spaces_but_not_tabs(check):
    check("string", text.normalize_text("x"), {" a b ": "A B", "\ta": "\tA"})


def test_concat_non_empty_skips_null_and_empty_parts(check):
    joined = text.concat_non_empty(", ", F.lit("a"), "x", F.lit("c"))
    check("string", joined, {"b": "a, b, c", "": "a, c", None: "a, c", " ": "a,  , c"})


def test_floor_div_rounds_down_without_precision_loss(check):
    check(
        "bigint",
        floor_div(F.col("x"), 10),
        {-1: -1, 19: 1, 2**62 + 7: (2**62 + 7) // 10},
    )


def test_epoch_millis_uses_utc_and_rounds_down(check):
    expected = {
        datetime(1970, 1, 1, microsecond=1_999): 1,
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
        datetime(2025, 3, 9, 2, 30): 1_741_487_400_000,
        None: None,
    }
    check("timestamp_ntz", times.epoch_millis("x"), expected)


def test_millis_to_date_returns_utc_date(check):
    expected = {
        1_700_000_000_123: date(2023, 11, 14),
        -1: date(1969, 12, 31),
        None: None,
    }
    check("bigint", times.millis_to_date("x"), expected)


def test_millis_to_date_clamps_only_out_of_range_values(check):
    millis_per_day = times.MILLIS_PER_DAY
    expected = {
        20_000_000 * millis_per_day: 20_000_000,
        -800_000 * millis_per_day: -800_000,
    }
    expected |= {2**63 - 1: 2**31 - 1, -(2**63): 1 - 2**31}
    check("bigint", F.unix_date(times.millis_to_date("x")), expected)


def test_timestamp_conversion_nulls_or_clamps_only_out_of_range_millis(check):
    max_millis = (2**63 - 1) // 1_000
    in_range = {
        millis: millis
        for millis in (
            1_740_787_200_000_000,
            -70_000_000_000_000,
            max_millis,
            -max_millis,
        )
    }
    check(
        "bigint",
        times.epoch_millis(times.millis_to_timestamp("x")),
        in_range | {max_millis + 1: None},
    )
    check(
        "bigint",
        times.epoch_millis(times.millis_to_clamped_timestamp("x")),
        in_range | {-(2**63): -max_millis},
    )


def test_millis_to_timestamp_ignores_session_time_zone_dst_gap(check):
    expected = {
        1_741_487_400_001: datetime(2025, 3, 9, 2, 30, 0, 1_000),
        -(2**63): None,
    }
    check("bigint", times.millis_to_timestamp("x"), expected)


def test_half_seconds_round_up(check):
    expected = {
        datetime(2025, 1, 1, microsecond=499_999): datetime(2025, 1, 1),
        datetime(2024, 12, 31, 23, 59, 59, 500_000): datetime(2025, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000): datetime(1970, 1, 1),
    }
    check("timestamp_ntz", times.round_to_second("x"), expected)


def test_document_expires_at_exactly_90_days(spark):
    dates_df = make_df(
        spark, "statement_gen_date date", [(date(2025, 1, 31),), (None,)]
    )
    expires_at = datetime(2025, 5, 1)
    assert (
        dates_df.where(RETENTION.keeps(expires_at - timedelta(seconds=1))).count() == 2
    )
    assert dates_df.where(RETENTION.keeps(expires_at)).collect() == [(None,)]


def test_time_zone_aware_as_of_is_converted_to_utc():
    as_of = datetime(2025, 4, 30, 20, tzinfo=timezone(timedelta(hours=-4)))
    assert RETENTION.last_expired_day(as_of) == date(2025, 1, 31)


def test_first_matching_rule_takes_precedence(check):
    x = F.col("x")
    label = rules.first_match({"huge": x > 100, "large": x > 10}, "other")
    check("int", label, {500: "huge", 50: "large", 5: "other", None: "other"})


def test_cohorts_are_assigned_consecutive_slots(check):
    weights = (2, 1, 7)
    cohort = rules.cohort(rules.cohort_slot("x", weights), weights)
    check("bigint", cohort, {0: 1, 11: 1, 2: 2, 3: 3, -1: 3, -8: 2})


def test_cohort_weights_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        rules.cohort_slot("x", (5, 0))


def test_barcode_fields_round_trip(spark):
    parts = dict(zip(mail.BARCODE_FIELDS, map(F.lit, (1, 22, 333, 4444, 55555))))
    barcode_df = spark.range(1).select(mail.barcode(**parts).alias("imb"))
    fields = barcode_df.select(*map(mail.barcode_field, mail.BARCODE_FIELDS)).first()
    assert fields == ("01", "022", "000333", "000004444", "00000055555")
