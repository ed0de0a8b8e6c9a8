"""Tests that approximate aggregates and samples stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, date_add, floor, lit

from pacehouse.reports import estimates
from pacehouse.reports.dashboard import dashboard_sample
from pacehouse.specifications import load_specification
from tests.support.awkward import edge_case_tables
from tests.support.compare import assert_same_rows, query, values
from tests.support.rows import land


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    rows = edge_case_tables() if request.param == "awkward" else {}
    return land(tmp_path_factory.mktemp(request.param), **rows)


def index_by_key(table, num_key_columns: int) -> dict[tuple, tuple]:
    rows = (tuple(row.values()) for row in table.to_pylist())
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_approx_active_athletes_are_within_tolerance(spark, tables):
    exact_sql = """
        WITH active AS (
            SELECT type, date_trunc('week', start_date)::DATE AS week, athlete_id, count(*) AS n
            FROM activities GROUP BY ALL
        )
        SELECT
            own.type, own.week, sum(n) FILTER (other.week = own.week)::BIGINT AS activities,
            count(DISTINCT athlete_id) FILTER (other.week = own.week) AS in_1,
            count(DISTINCT athlete_id) FILTER (other.week > own.week - 28) AS in_4,
            count(DISTINCT athlete_id) AS in_52
        FROM (SELECT DISTINCT type, week FROM active) AS own
        JOIN active AS other ON other.type = own.type AND own.week - other.week BETWEEN 0 AND 357
        GROUP BY ALL"""
    expected = index_by_key(query(tables, exact_sql), 2)
    estimated = index_by_key(
        estimates.approx_active_athletes(spark, tables).toArrow(), 2
    )
    assert estimated.keys() == expected.keys()
    for key, (activity_count, *athlete_counts) in expected.items():
        assert estimated[key][0] == activity_count
        assert list(estimated[key][1:]) == pytest.approx(
            athlete_counts, rel=0.05, abs=1
        )


def test_approx_active_athletes_are_within_tolerance_at_high_cardinality(spark):
    # Three weeks of 100,000 athletes each, with 50% overlap between consecutive weeks.
    week = floor(col("id") / 100_000).cast("int")
    activities_df = spark.range(300_000).select(
        lit("Run").alias("type"),
        date_add(lit("2022-01-03").cast("date"), week * 7).alias("start_date"),
        (col("id") - week * 50_000).alias("athlete_id"),
    )
    rolling_df = estimates.estimate_rolling_active_athletes(
        estimates.weekly_athlete_sketches(activities_df)
    )
    assert values(rolling_df, "athletes_4w") == pytest.approx(
        [100_000, 150_000, 200_000], rel=0.05
    )


def test_approx_percentiles_are_within_rank_error(spark, tables):
    exact_sql = """
        SELECT year(start_date) AS year, workout_type, metric, list(value ORDER BY value) AS sorted
        FROM (SELECT * REPLACE (kudos_count::DOUBLE AS kudos_count) FROM activities)
        UNPIVOT (value FOR metric IN (distance, average_speed, kudos_count))
        WHERE type = 'Run' AND start_date IS NOT NULL
        GROUP BY ALL"""
    expected = index_by_key(query(tables, exact_sql), 3)
    estimated = index_by_key(
        estimates.approx_run_percentiles(spark, tables).toArrow(), 3
    )
    assert estimated.keys() == expected.keys()
    for key, (sorted_values,) in expected.items():
        count, *percentiles = estimated[key]
        assert count == len(sorted_values)
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in sorted_values
            assert bisect_left(sorted_values, value) / count <= quantile + 0.005
            assert bisect_right(sorted_values, value) / count >= quantile - 0.005


def test_approx_busiest_cells_match_exact_counts(spark, tables):
    exact_sql = f"""
        SELECT
            floor(lat * 16)::INTEGER AS cell_y, floor(lng * 16)::INTEGER AS cell_x,
            count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
        FROM ({load_specification("placed_activities")})
        GROUP BY cell_y, cell_x
        QUALIFY estimated_rows >= 0.005 * total_rows"""
    assert_same_rows(
        estimates.approx_busiest_cells(spark, tables), query(tables, exact_sql)
    )


def test_dashboard_sample_is_representative_of_each_stratum(spark, tables):
    def group_by_stratum(rows: list[dict]) -> dict[tuple, list[dict]]:
        grouped = {}
        for row in rows:
            year = row["start_date"] and row["start_date"].year
            grouped.setdefault((year, row["type"]), []).append(row)
        return grouped

    population = group_by_stratum(query(tables, "FROM activities").to_pylist())
    samples = group_by_stratum(dashboard_sample(spark, tables).toArrow().to_pylist())
    assert samples.keys() == population.keys()
    for stratum, rows in population.items():
        sample = samples[stratum]
        assert len(sample) == min(len(rows), 200)
        weights = {(row.pop("stratum_rows"), row.pop("weight")) for row in sample}
        assert weights == {(len(rows), len(rows) / len(sample))}
        assert Counter(tuple(r.values()) for r in sample) <= Counter(
            tuple(r.values()) for r in rows
        )
        for column in ("distance", "start_date", "kudos_count"):
            all_values, sampled = (
                sorted(row[column] for row in dataset if row[column] is not None)
                for dataset in (rows, sample)
            )
            for x in sampled:
                cdf_diff = bisect_right(sampled, x) / len(sample) - bisect_right(
                    all_values, x
                ) / len(rows)
                assert abs(cdf_diff) <= 0.2
