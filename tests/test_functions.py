"""Edge-case tests for the rounding, date and time zone functions."""

from datetime import date, datetime

from pyspark.sql.functions import lit

from pacehouse.functions.dates import timestamp_ntz_literal, week_start
from pacehouse.functions.stats import round_to_tenths, round_to_bigint, rounded_percent
from pacehouse.functions.zones import to_local_time
from tests.support.compare import values
from tests.support.rows import activity, make_dataframe


def evaluate_columns(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    integers = (
        round_to_bigint(lit(value)) for value in (0.5, -2.5, 0.7 - 0.2, 0.49999, 1e300)
    )
    assert evaluate_columns(spark, *integers) == [1, -3, 1, 0, None]
    tenths = (round_to_tenths(lit(value)) for value in (247 / 20, -0.25, 0.15 * 3))
    assert evaluate_columns(spark, *tenths) == [12.4, -0.3, 0.5]


def test_percentages_are_rounded_from_exact_fraction(spark):
    fractions = [(1, 8), (-1, 8), (1, -8), (1, 3), (5, 0), (10**16 - 1, 2 * 10**18)]
    percents = (rounded_percent(lit(num), lit(denom)) for num, denom in fractions)
    assert evaluate_columns(spark, *percents) == [13, -13, -13, 33, None, 0]


def test_week_start_is_monday_across_year_boundaries(spark):
    timestamps = ("2022-01-02 23:59:59.999999", "2022-01-03", "1969-12-31")
    mondays = evaluate_columns(
        spark, *(week_start(timestamp_ntz_literal(ts)) for ts in timestamps)
    )
    assert mondays == [date(2021, 12, 27), date(2022, 1, 3), date(1969, 12, 29)]


def test_local_time_handles_dst_and_requires_exact_timezone_names(spark):
    cases = [
        ("2022-03-27 00:59", "Europe/Berlin", datetime(2022, 3, 27, 1, 59)),
        ("2022-03-27 01:00", "Europe/Berlin", datetime(2022, 3, 27, 3, 0)),
        ("2022-07-01 12:00", "EST", datetime(2022, 7, 1, 7, 0)),
        *(
            ("2022-07-01", zone, None)
            for zone in ("europe/berlin", "UTC ", "+01:00", "PST", None)
        ),
    ]
    rows = [
        activity(str(i), start, timezone=zone)
        for i, (start, zone, _) in enumerate(cases)
    ]
    df = make_dataframe(spark, rows).withColumn(
        "local", to_local_time("start_date", "timezone")
    )
    assert [local_time for _, local_time in values(df, "id", "local")] == [
        case[2] for case in cases
    ]
