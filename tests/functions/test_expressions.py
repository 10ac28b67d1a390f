import hashlib
from collections import Counter
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql.functions import col

from hustings.functions.draws import lottery_ticket, uniform_index
from hustings.functions.text import fold_name, fold_text, concat_non_null, phone_digits
from hustings.functions.times import (
    QUARTER_HOUR,
    age_in_years,
    floor_time,
    format_vote_time,
    leading_date,
    parse_vote_time,
    utc_date,
    utc_hour,
)


def evaluate_expression(spark, expression, **columns):
    return (
        spark.createDataFrame(pa.table(columns))
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def check(spark, function, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, function(col("x")), x=list(cases))))
        == cases
    )


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_concat_non_null_skips_nulls_but_keeps_empty_strings(spark):
    joined = evaluate_expression(
        spark,
        concat_non_null("a", "b"),
        a=["Ann", None, None, ""],
        b=["Lee", "Lee", None, "Lee"],
    )
    assert joined == ["Ann Lee", "Lee", None, " Lee"]


def test_text_normalisation_changes_only_case_and_ascii_spaces(spark):
    check(
        spark,
        fold_text,
        {" ÉLM  St ": "élm  st", "\tA ": "\ta ", "  ": None, None: None},
    )
    check(spark, fold_name, {" Ann   LEE ": "ann lee", "": None})


def test_phone_digits_returns_null_for_placeholders(spark):
    check(
        spark,
        phone_digits,
        {"(01) 2-3": "0123", "000-000": None, "none": None, "٣": None},
    )


def test_parse_vote_time_requires_valid_timestamp_in_exact_format(spark):
    wrong_format = [
        "2024-3-12 10:00:00",
        "2024-03-12T10:00:00",
        "2024-03-12 10:00:00.5",
        "2024-03-12 10:00:00\n",
    ]
    invalid = [
        "2023-02-29 10:00:00",
        "2024-03-12 24:00:00",
        "2024-03-12 10:00:60",
        "0000-01-01 00:00:00",
        "",
    ]
    check(
        spark,
        parse_vote_time,
        {"2024-02-29 23:59:59": utc_datetime(2024, 2, 29, 23, 59, 59)}
        | dict.fromkeys(wrong_format + invalid),
    )


def test_format_vote_time_uses_utc_and_drops_fractional_seconds(spark):
    cases = {
        utc_datetime(2024, 3, 12, 23, 59, 59, 999_999): "2024-03-12 23:59:59",
        utc_datetime(1969, 12, 31, 23, 59, 59, 500_000): "1969-12-31 23:59:59",
        utc_datetime(1, 1, 1): "0001-01-01 00:00:00",
        None: None,
    }
    check(spark, format_vote_time, cases)


def test_time_buckets_use_utc_before_and_after_epoch(spark):
    post_epoch = utc_datetime(2024, 3, 12, 23, 59, 59)
    pre_epoch = utc_datetime(1969, 12, 31, 23, 50)
    quarter_hours = {
        post_epoch: utc_datetime(2024, 3, 12, 23, 45),
        pre_epoch: utc_datetime(1969, 12, 31, 23, 45),
    }
    check(spark, lambda timestamp: floor_time(timestamp, QUARTER_HOUR), quarter_hours)
    check(
        spark, utc_date, {post_epoch: date(2024, 3, 12), pre_epoch: date(1969, 12, 31)}
    )
    check(spark, utc_hour, {post_epoch: 23, pre_epoch: 23, None: None})


def test_leading_date(spark):
    valid_cases = {
        "1980-05-01T23:59:59-11:00": date(1980, 5, 1),
        "1980-05-01": date(1980, 5, 1),
    }
    check(
        spark,
        leading_date,
        valid_cases
        | dict.fromkeys(["1980-02-30T00:00:00Z", "1980-5-1", "1980", "unknown", None]),
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    as_of_dates = [
        date(2022, 2, 28),
        date(2022, 3, 1),
        date(2024, 2, 29),
        date(2003, 6, 1),
    ]
    assert evaluate_expression(
        spark, age_in_years("born", "on"), born=[date(2004, 2, 29)] * 4, on=as_of_dates
    ) == [17, 18, 20, -1]


def test_lottery_ticket_is_sha256_of_seed_and_key(spark):
    check(spark, lottery_ticket, {"é": hashlib.sha256("42:é".encode()).hexdigest()})


def test_uniform_index_is_evenly_distributed_and_depends_on_seed(spark):
    keys = [f"v{i}" for i in range(9000)]
    indices = evaluate_expression(spark, uniform_index("x", 3), x=keys)
    assert all(abs(Counter(indices)[index] - 3000) < 200 for index in range(3))
    assert indices != evaluate_expression(spark, uniform_index("x", 3, seed=1), x=keys)
