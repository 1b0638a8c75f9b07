"""Each job against its plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from daybook.plans import charts, marketplace
from daybook.streaming import queries
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    (marketplace.event_types_daily_job, marketplace.EVENT_TYPES_DAILY_SQL),
    (marketplace.ingest_market_events_job, marketplace.INGESTED_EVENTS_SQL),
    (marketplace.top_categories_by_views_job, marketplace.TOP_CATEGORIES_BY_VIEWS_SQL),
    (marketplace.category_level_views_job, marketplace.CATEGORY_LEVEL_VIEWS_SQL),
    (marketplace.top_brands_per_category_job, marketplace.TOP_BRANDS_PER_CATEGORY_SQL),
    (marketplace.brand_purchase_split_job, marketplace.BRAND_PURCHASE_SPLIT_SQL),
    (marketplace.user_purchase_totals_job, marketplace.USER_PURCHASE_TOTALS_SQL),
    (marketplace.purchase_price_histogram_job, marketplace.PURCHASE_PRICE_HISTOGRAM_SQL),
    (marketplace.hourly_sales_for_week_job, marketplace.HOURLY_SALES_FOR_WEEK_SQL),
    (marketplace.hourly_running_revenue_job, marketplace.HOURLY_RUNNING_REVENUE_SQL),
    (marketplace.hourly_daily_average_job, marketplace.HOURLY_DAILY_AVERAGE_SQL),
    (marketplace.purchases_by_week_of_month_job, marketplace.PURCHASES_BY_WEEK_OF_MONTH_SQL),
    (marketplace.daily_purchase_price_stats_job, marketplace.DAILY_PURCHASE_PRICE_STATS_SQL),
    (marketplace.event_date_range_job, marketplace.EVENT_DATE_RANGE_SQL),
    (marketplace.event_duplicate_audit_job, marketplace.EVENT_DUPLICATE_AUDIT_SQL),
    (marketplace.distinct_events_job, marketplace.DISTINCT_EVENTS_SQL),
    (marketplace.quarantine_bad_events_job, marketplace.QUARANTINE_BAD_EVENTS_SQL),
    (marketplace.daily_marketplace_refresh_job, marketplace.EVENT_TYPES_DAILY_SQL),
    (charts.ingest_tracks_job, charts.INGEST_TRACKS_SQL),
    (charts.yearly_chart_job, charts.YEARLY_CHART_SQL),
    (charts.yearly_chart_with_ties_job, charts.YEARLY_CHART_WITH_TIES_SQL),
    (charts.artist_chart_songs_job, charts.ARTIST_CHART_SONGS_SQL),
    (charts.artist_chart_years_job, charts.ARTIST_CHART_YEARS_SQL),
    (charts.top_artists_by_chart_songs_job, charts.TOP_ARTISTS_BY_CHART_SONGS_SQL),
    (charts.artist_adjacent_years_job, charts.ARTIST_ADJACENT_YEARS_SQL),
    (charts.artist_repeat_years_job, charts.ARTIST_REPEAT_YEARS_SQL),
    (charts.artist_longest_streak_job, charts.ARTIST_LONGEST_STREAK_SQL),
    (charts.artist_chart_year_lists_job, charts.ARTIST_CHART_YEAR_LISTS_SQL),
    (charts.artist_year_gaps_job, charts.ARTIST_YEAR_GAPS_SQL),
    (charts.artist_year_runs_job, charts.ARTIST_YEAR_RUNS_SQL),
    (charts.artist_active_years_job, charts.ARTIST_ACTIVE_YEARS_SQL),
    (charts.track_duplicate_audit_job, charts.TRACK_DUPLICATE_AUDIT_SQL),
    (charts.artist_row_duplicate_audit_job, charts.ARTIST_ROW_DUPLICATE_AUDIT_SQL),
    (charts.track_name_word_count_job, charts.TRACK_NAME_WORD_COUNT_SQL),
    (charts.tracks_per_release_year_job, charts.TRACKS_PER_RELEASE_YEAR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, tables_dir(scale)), sql, scale)


MONEY_CASES = [
    (marketplace.user_purchase_totals_job, marketplace.USER_PURCHASE_TOTALS_SQL),
    (marketplace.hourly_sales_for_week_job, marketplace.HOURLY_SALES_FOR_WEEK_SQL),
    (marketplace.hourly_running_revenue_job, marketplace.HOURLY_RUNNING_REVENUE_SQL),
    (marketplace.hourly_daily_average_job, marketplace.HOURLY_DAILY_AVERAGE_SQL),
    (marketplace.purchases_by_week_of_month_job, marketplace.PURCHASES_BY_WEEK_OF_MONTH_SQL),
    (marketplace.daily_purchase_price_stats_job, marketplace.DAILY_PURCHASE_PRICE_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", MONEY_CASES, ids=[job.__name__ for job, _ in MONEY_CASES])
def test_money_sums_are_exact_whatever_the_partitioning(spark, job, sql):
    """Sums of prices match the SQL bit for bit, and do not change with the shuffle partition count."""
    want = sorted(repr(tuple(r)) for r in duck("sf0.01").execute(sql).fetchall())
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            got = sorted(repr(tuple(r)) for r in job(spark, tables_dir("sf0.01")).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert got == want
