"""Spark chooses physical plans that scale to large datasets."""

import re

import pytest

from millrace.plans import bank, categories, customers, fx, products, staff, wiki, words
from millrace.queries import bank as bank_queries
from millrace.queries import bank_sql, directory, directory_sql, staff_sql
from millrace.queries import staff as staff_queries
from millrace.sources.tables import read_table
from millrace.streaming import device_history
from millrace.workspace import materialize
from tests.support import assert_matches_sql, get_physical_plan

JOIN_QUERY_TO_SQL = {
    bank_queries.bank_ledger_sgd: bank_sql.LEDGER_SQL,
    bank_queries.bank_monthly_sgd_totals: bank_sql.MONTHLY_TOTALS_SQL,
    staff_queries.adult_department_employees: staff_sql.ADULT_EMPLOYEES_SQL,
    staff_queries.employee_budgets_flat: staff_sql.EMPLOYEE_FLAT_BUDGETS_SQL,
    directory.business_category_bridge: directory_sql.CATEGORY_BRIDGE_SQL,
    directory.category_monthly_ratings: directory_sql.MONTHLY_RATINGS_SQL,
    directory.category_families: directory_sql.CATEGORY_FAMILIES_SQL,
}


@pytest.fixture
def read(spark, small_tables):
    return lambda name: read_table(spark, small_tables, name)


def steps(df) -> list[str]:
    """Return the physical plan's operator names, from the scans up."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("query", JOIN_QUERY_TO_SQL, ids=lambda query: query.__name__)
def test_joins_match_sql_without_broadcast(spark, odd_tables, no_broadcast, query):
    assert_matches_sql(query(spark, odd_tables), JOIN_QUERY_TO_SQL[query], odd_tables)


def test_scan_uses_predicate_pushdown_and_column_pruning(read):
    plan = get_physical_plan(
        wiki.count_edits_by_channel(wiki.filter_human_edits(read("wiki_edits")))
    )
    assert "EqualTo(country_name,United States)" in plan
    assert (
        "ReadSchema: struct<channel:string,is_robot:boolean,country_name:string>"
        in plan
    )


def test_ledger_does_not_shuffle_transactions(read):
    rates = materialize(fx.rebase_rates(read("fx_snapshots")), "rates")
    operators = steps(bank.ledger(read("bank_txns"), rates))
    assert operators.count("BroadcastHashJoin") == 2
    assert "Exchange" not in operators


@pytest.mark.parametrize(
    "report", [categories.monthly_ratings, categories.top_businesses]
)
def test_category_report_joins_do_not_reparse_json(read, no_broadcast, report):
    assert "from_json" not in get_physical_plan(
        report(read("business_lines"), read("reviews"))
    )


def test_statement_dates_are_parsed_once(read):
    assert (
        get_physical_plan(bank.daily_net_amounts(read("bank_txns"))).count("d-MMM-yy")
        == 1
    )


def test_cleaning_and_extraction_use_one_scan_and_no_shuffle(read):
    products_df = read("shop_products")
    for result in (
        customers.apply_cleaning_rules(read("shop_customers")),
        products.extract_details(products_df),
        products.extract_ratings(products_df),
    ):
        assert set(steps(result)) <= {
            "Scan",
            "ColumnarToRow",
            "Filter",
            "Generate",
            "Project",
        }
        assert steps(result).count("Scan") == 1


def test_quality_profile_stages_share_one_scan(read):
    assert steps(customers.quality_profile(read("shop_customers"))).count("Scan") == 1


def test_partial_aggregation_precedes_first_shuffle(read):
    for result in (
        words.count_words(read("documents"), "text"),
        words.frequent_words(read("reviews"), "review_text"),
        wiki.channel_reach(read("wiki_edits")),
        products.brand_summary(read("shop_products")),
        categories.extract_memberships(read("business_lines")),
        device_history.sessions(read("iot_readings")),
    ):
        operators = steps(result)
        assert operators[operators.index("Exchange") - 1].endswith("HashAggregate")
        assert not any("Python" in name for name in operators)


def test_budget_arrays_are_exploded_after_join(read):
    operators = steps(
        staff.employee_budgets_flat(read("employees"), read("department_budgets"))
    )
    assert operators.index("Generate") > operators.index("BroadcastHashJoin")


def test_top_channels_avoids_global_sort(read):
    assert "TakeOrderedAndProject" in steps(wiki.top_channels(read("wiki_edits")))
