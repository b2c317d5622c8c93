"""Every query with an exact result matches the columns, types and rows of its reference SQL."""

import pytest

from millrace.queries import (
    bank,
    bank_sql,
    devices,
    devices_sql,
    directory,
    directory_sql,
    fx,
    fx_sql,
    shop,
    shop_sql,
    staff,
    staff_sql,
    wiki,
    wiki_sql,
    words,
    words_sql,
)
from tests.support import assert_matches_sql

QUERY_TO_SQL = {
    fx.fx_rates_backfill: fx_sql.REBASED_RATES_SQL,
    fx.fx_daily_upsert: fx_sql.RATE_HISTORY_SQL,
    fx.fx_error_log: fx_sql.FAILED_FETCHES_SQL,
    bank.bank_statement_ingest: bank_sql.INGESTED_STATEMENT_SQL,
    bank.bank_ledger_sgd: bank_sql.LEDGER_SQL,
    bank.bank_currency_split: bank_sql.CURRENCY_SIDES_SQL,
    bank.bank_statement_validation: bank_sql.QUARANTINED_TRANSACTIONS_SQL,
    bank.fx_backfill_dates: bank_sql.DATES_TO_BACKFILL_SQL,
    bank.bank_monthly_sgd_totals: bank_sql.MONTHLY_TOTALS_SQL,
    bank.bank_account_balances: bank_sql.ACCOUNT_BALANCES_SQL,
    bank.bank_last_known_rates: bank_sql.LAST_KNOWN_RATES_SQL,
    bank.stream_ledger_totals: bank_sql.DAILY_TOTALS_SQL,
    wiki.wiki_human_us_edits: wiki_sql.HUMAN_US_EDITS_SQL,
    wiki.wiki_channel_counts: wiki_sql.CHANNEL_COUNTS_SQL,
    wiki.wiki_top_channels: wiki_sql.TOP_CHANNELS_SQL,
    wiki.wiki_hourly_activity: wiki_sql.HOURLY_ACTIVITY_SQL,
    words.word_count: words_sql.WORD_COUNTS_SQL,
    staff.adult_department_employees: staff_sql.ADULT_EMPLOYEES_SQL,
    staff.employee_budget_paths: staff_sql.BUDGET_PATHS_SQL,
    staff.budgets_flatten: staff_sql.FLAT_BUDGETS_SQL,
    staff.employee_budgets_flat: staff_sql.EMPLOYEE_FLAT_BUDGETS_SQL,
    staff.department_budget_per_head: staff_sql.BUDGET_PER_HEAD_SQL,
    staff.hiring_window_teams: staff_sql.HIRING_WINDOWS_SQL,
    staff.stream_large_teams: staff_sql.LARGE_TEAMS_SQL,
    staff.stream_large_teams_append: staff_sql.CLOSED_LARGE_TEAMS_SQL,
    staff.stream_hiring_windows_append: staff_sql.CLOSED_HIRING_WINDOWS_SQL,
    devices.stream_device_counts: devices_sql.WINDOW_COUNTS_SQL,
    devices.stream_device_counts_append: devices_sql.PARTIAL_COUNTS_SQL,
    devices.stream_temperature_averages: devices_sql.WINDOW_AVERAGES_SQL,
    devices.stream_temperature_pieces: devices_sql.PARTIAL_AVERAGES_SQL,
    devices.temperature_dashboard: devices_sql.DASHBOARD_SQL,
    devices.temperature_device_series: devices_sql.DEVICE_SERIES_SQL,
    devices.temperature_pivot: devices_sql.DEVICE_PIVOT_SQL,
    devices.stream_late_readings: devices_sql.ON_TIME_WINDOWS_SQL,
    devices.stream_late_data_report: devices_sql.DELIVERY_COUNTS_SQL,
    devices.stream_readings_once: devices_sql.DISTINCT_READINGS_SQL,
    devices.stream_device_sessions: devices_sql.DEVICE_SESSIONS_SQL,
    shop.customers_clean: shop_sql.CLEAN_CUSTOMERS_SQL,
    shop.customers_quality_profile: shop_sql.CUSTOMER_QUALITY_ISSUES_SQL,
    shop.contact_length_profile: shop_sql.PHONE_LENGTHS_SQL,
    shop.customers_name_preview: shop_sql.NAME_PREVIEW_SQL,
    shop.customers_email_preview: shop_sql.EMAIL_PREVIEW_SQL,
    shop.customers_phone_preview: shop_sql.PHONE_PREVIEW_SQL,
    shop.product_details_table: shop_sql.PRODUCT_DETAILS_SQL,
    shop.product_rating_table: shop_sql.PRODUCT_RATINGS_SQL,
    shop.products_with_ratings: shop_sql.PRODUCTS_WITH_RATINGS_SQL,
    shop.product_sizes: shop_sql.PRODUCT_SIZES_SQL,
    shop.brand_rating_summary: shop_sql.BRAND_RATINGS_SQL,
    shop.shop_inventory_load: shop_sql.LOADED_STOCK_SQL,
    shop.shop_integrity_check: shop_sql.INTEGRITY_VIOLATIONS_SQL,
    shop.store_stock_report: shop_sql.STORE_STOCK_SQL,
    directory.business_schema_export: directory_sql.JSON_FIELD_TYPES_SQL,
    directory.businesses_upsert: directory_sql.CURRENT_BUSINESSES_SQL,
    directory.category_dimension: directory_sql.CATEGORY_DIMENSION_SQL,
    directory.business_category_bridge: directory_sql.CATEGORY_BRIDGE_SQL,
    directory.category_dimension_untrimmed: directory_sql.UNTRIMMED_LISTINGS_SQL,
    directory.category_dimension_merge: directory_sql.EXTENDED_DIMENSION_SQL,
    directory.category_monthly_ratings: directory_sql.MONTHLY_RATINGS_SQL,
    directory.category_top_businesses: directory_sql.TOP_BUSINESSES_SQL,
    directory.category_families: directory_sql.CATEGORY_FAMILIES_SQL,
    directory.reviews_calendar: directory_sql.REVIEW_CALENDAR_SQL,
    directory.reviews_weekday_pivot: directory_sql.WEEKDAY_COUNTS_SQL,
    directory.business_adjusted_ratings: directory_sql.ADJUSTED_RATINGS_SQL,
}

ORDERED_QUERIES = {
    wiki.wiki_top_channels,
    devices.stream_device_counts,
    devices.temperature_dashboard,
    devices.temperature_device_series,
    devices.temperature_pivot,
}


@pytest.mark.parametrize("query", QUERY_TO_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, any_tables, query):
    result = query(spark, any_tables)
    assert_matches_sql(
        result, QUERY_TO_SQL[query], any_tables, ordered=query in ORDERED_QUERIES
    )
