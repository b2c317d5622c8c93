"""Registry of CLI jobs and their input readers."""

from millrace.operators.flatten import flatten
from millrace.operators.profile import column_profile
from millrace.plans import (
    airline,
    bank,
    businesses,
    categories,
    customers,
    flights,
    fx,
    products,
    reviews,
    robot_model,
    shop,
    staff,
    star_model,
    stock,
    taxi,
    temperature,
    wiki,
    words,
)
from millrace.plans.adjusted_ratings import adjusted_ratings
from millrace.sources.csv_files import read_csv
from millrace.sources.tables import stream_parquet
from millrace.sources.text_files import read_lines
from millrace.sources.versioned import superseded_folders
from millrace.streaming import (
    device_history,
    devices,
    flight_state,
    hires,
    late_data,
    ledger,
    messages,
)

JOBS = {
    "fx-backfill": fx.backfill_rates,
    "fx-daily": fx.load_day,
    "fx-errors": fx.log_failed_fetches,
    "fx-missing-dates": bank.dates_to_backfill,
    "bank-ingest": bank.ingest_statement,
    "bank-ledger": bank.build_ledger,
    "bank-currency-sides": bank.with_currency_side,
    "bank-store-sides": bank.store_currency_sides,
    "bank-balances": bank.account_balances,
    "bank-validate": bank.validate_statement,
    "bank-monthly-totals": bank.monthly_totals,
    "bank-last-known-rates": bank.last_known_rates,
    "bank-stream-totals": ledger.keep_daily_totals,
    "bank-read-totals": ledger.read_daily_totals,
    "wiki-human-edits": wiki.store_human_edits,
    "wiki-channel-counts": wiki.store_channel_counts,
    "wiki-top-channels": wiki.top_channels,
    "wiki-hourly-activity": wiki.hourly_activity,
    "wiki-channel-reach": wiki.channel_reach,
    "wiki-robot-scores": robot_model.score_edits,
    "taxi-paid-fares": taxi.paid_fares,
    "taxi-multi-passenger": taxi.report_multi_passenger_trips,
    "words-count": words.count_words_in_files,
    "words-frequent": words.frequent_words,
    "words-stream": messages.keep_word_counts,
    "words-read-counts": messages.read_word_counts,
    "words-stream-console": messages.show_word_counts,
    "flights-profile": column_profile,
    "flights-resize": flights.resize_files,
    "flights-layout": flights.write_layout,
    "flights-read-layout": flights.read_layout,
    "flights-carrier-totals": flights.carrier_totals,
    "flights-punctuality": flights.punctuality,
    "flights-time-layouts": flights.time_layouts,
    "airline-publish": airline.publish_flights,
    "airline-count-carriers": airline.count_carriers,
    "airline-relay": airline.relay_recent_flights,
    "airline-reconcile": airline.reconcile,
    "airline-warehouse-load": airline.load_warehouse,
    "airline-warehouse-count": airline.warehouse_row_count,
    "airline-warehouse-query": airline.ask_warehouse,
    "airline-stream-state": flight_state.keep_latest_flights,
    "airline-read-state": flight_state.read_latest_flights,
    "messages-forward": messages.forward_messages,
    "messages-to-csv": messages.matches_to_csv,
    "messages-to-database": messages.matches_to_database,
    "staff-export-adults": staff.export_adult_employees,
    "staff-flatten-budgets": staff.flatten_budgets,
    "staff-budget-paths": staff.employee_budget_paths,
    "staff-budgets-flat": staff.employee_budgets_flat,
    "staff-budget-per-head": staff.budget_per_head,
    "hires-windows": staff.hiring_windows,
    "hires-stream-teams": hires.keep_large_teams,
    "hires-read-teams": hires.read_large_teams,
    "hires-teams-console": hires.show_large_teams,
    "hires-append-teams": hires.append_large_teams,
    "devices-counts": devices.keep_window_counts,
    "devices-read-counts": devices.read_window_counts,
    "devices-counts-console": devices.show_window_counts,
    "devices-count-pieces": devices.append_count_pieces,
    "devices-pieces-console": devices.show_count_pieces,
    "devices-averages": devices.append_temperature_averages,
    "devices-summaries": devices.append_window_summaries,
    "devices-take-delivery": late_data.take_delivery,
    "devices-late-report": late_data.keep_report,
    "devices-read-late-report": late_data.read_report,
    "devices-archive": device_history.archive_readings,
    "devices-sessions": device_history.keep_sessions,
    "devices-read-sessions": device_history.read_sessions,
    "temperature-dashboard": temperature.dashboard,
    "temperature-series": temperature.device_series,
    "temperature-pivot": temperature.device_pivot,
    "temperature-quantiles": temperature.area_quantiles,
    "shop-create": shop.create_tables,
    "shop-load": shop.load_table,
    "shop-empty": shop.empty_table,
    "shop-unshipped-items": shop.unshipped_items,
    "shop-purge-items": shop.purge_unshipped_items,
    "shop-check-statuses": shop.check_statuses,
    "shop-check-integrity": stock.integrity_faults,
    "shop-stock-report": stock.stock_report,
    "customers-profile": customers.quality_profile,
    "customers-phone-lengths": customers.phone_length_profile,
    "customers-name-preview": customers.name_preview,
    "customers-email-preview": customers.email_preview,
    "customers-phone-preview": customers.phone_preview,
    "customers-clean": customers.clean_table,
    "customers-alter": customers.alter_table,
    "products-details": products.save_details,
    "products-ratings": products.save_ratings,
    "products-with-ratings": products.details_with_ratings,
    "products-sizes": products.sizes,
    "products-brands": products.brand_summary,
    "businesses-schema": businesses.export_schema,
    "businesses-merge": businesses.merge_dump,
    "businesses-read": businesses.read_businesses,
    "businesses-adjusted-ratings": adjusted_ratings,
    "categories-dimension": categories.save_dimension,
    "categories-bridge": categories.save_bridge,
    "categories-read-bridge": categories.named_bridge,
    "categories-extend": categories.extend_dimension,
    "categories-read-extended": categories.read_extended_dimension,
    "categories-monthly-ratings": categories.monthly_ratings,
    "categories-top-businesses": categories.top_businesses,
    "categories-families": categories.families,
    "reviews-calendar": reviews.save_calendar_table,
    "reviews-weekdays": reviews.weekday_counts,
    "reviews-predict-stars": star_model.rate_reviews,
    "tables-flatten": flatten,
    "tables-superseded": superseded_folders,
}

# Readers for DataFrame parameters, keyed by parameter name. Unlisted names default to Parquet.
READERS = {
    "averages": temperature.read_averages,
    "budgets": staff.read_budgets,
    "edits": wiki.read_edits,
    "flights": flights.read_flights,
    "line_stream": messages.follow_lines,
    "lines": businesses.read_business_lines,
    "rates": fx.read_rates,
    "records": read_csv,
    "reviews": reviews.read_reviews,
    "snapshots": fx.read_snapshots,
    "stream": stream_parquet,
    "texts": read_lines,
    "trips": taxi.read_trips,
}
