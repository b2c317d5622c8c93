"""Data quality profiling and cleaning for the shop's customer table.

Each cleaning rule returns a mapping of column updates. The rules are applied in order, in a single
pass over the table, and the table is overwritten once.
"""

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from millrace.functions.numbers import shortest_text, whole_part
from millrace.functions.text import after_first, before_first, empty_to_null
from millrace.plans.shop import get_or_create_shop_table
from millrace.reporting import Report, Tally, report_metrics

# Expected phone number length, placeholder for shorter numbers, and required email substring.
PHONE_LENGTH = 10
DEFAULT_PHONE = 9999999999
EMAIL_SUFFIX = ".com"

ColumnUpdates = dict[str, Column]


def split_full_name() -> ColumnUpdates:
    """Split the full name on the first space. A single word is treated as the last name."""
    full_name = col("full_name")
    return {
        "first_name": before_first(full_name, " "),
        "last_name": after_first(full_name, " "),
    }


def complete_email() -> ColumnUpdates:
    """Append ``.com`` to email addresses that do not contain it (case-insensitive)."""
    email = col("email_address")
    cleaned_email = when(
        _is_email_suffix_missing(), concat(email, lit(EMAIL_SUFFIX))
    ).otherwise(email)
    return {"email_address": cleaned_email}


def strip_phone_fraction() -> ColumnUpdates:
    """Truncate phone numbers to their integer part."""
    return {"contact_number": whole_part(col("contact_number"))}


def default_short_phone() -> ColumnUpdates:
    """Replace phone numbers that are too short with ``DEFAULT_PHONE``."""
    default_if_short = when(_phone_length() < PHONE_LENGTH, DEFAULT_PHONE)
    return {"contact_number": default_if_short.otherwise(col("contact_number"))}


def fill_names_from_email() -> ColumnUpdates:
    """If either name is null, derive both from an email address such as ``first.last@host``."""
    return {
        name: when(_is_name_missing(), value).otherwise(col(name))
        for name, value in _parse_names_from_email().items()
    }


CLEANING_RULES = (
    split_full_name,
    complete_email,
    strip_phone_fraction,
    default_short_phone,
    fill_names_from_email,
)


def apply_cleaning_rules(
    customers: DataFrame, counter: Tally | None = None
) -> DataFrame:
    """Apply all cleaning rules and drop ``full_name``. The operation is idempotent.

    If given, ``counter`` records the number of rows each rule changes, keyed by rule name.
    """
    rules = CLEANING_RULES if "full_name" in customers.columns else CLEANING_RULES[1:]
    cleaned_df = reduce(_apply, rules, customers)
    flag_cols = [rule.__name__ for rule in rules]
    if counter is not None:
        cleaned_df = counter.watch(
            cleaned_df, "rows", **{flag: col(flag) for flag in flag_cols}
        )
    return cleaned_df.drop("full_name", *flag_cols)


def clean_table(spark: SparkSession, database: str) -> Report:
    """Overwrite the customer table with cleaned rows and report the rows changed per rule."""
    table = get_or_create_shop_table(spark, database, "customers")
    counter = Tally()
    table.replace(apply_cleaning_rules(table.read(), counter))
    return report_metrics("customers.clean_table", **counter.counts())


def alter_table(
    spark: SparkSession, database: str, blank_from: int = 385, seed: int = 0
) -> None:
    """Backfill random phone numbers and null out ``full_name`` for IDs >= ``blank_from``.

    The phone column is added to the customer table if missing; existing numbers are preserved.
    Numbers are hashed from the customer ID and seed, so task retries are deterministic.
    """
    table = get_or_create_shop_table(spark, database, "customers")
    customers = table.read()
    customer_id = col("customer_id")
    unscaled_phone = pmod(xxhash64(lit(seed), customer_id), lit(DEFAULT_PHONE * 10 + 1))
    phone = (unscaled_phone.cast("decimal(11,0)") / 10).cast("decimal(11,1)")
    if "contact_number" in customers.columns:
        phone = coalesce("contact_number", phone)
    updates = {"contact_number": phone}
    if "full_name" in customers.columns:
        updates["full_name"] = when(customer_id < blank_from, col("full_name"))
    table.replace(customers.withColumns(updates))


def quality_profile(customers: DataFrame) -> DataFrame:
    """Compute data quality metrics before and after cleaning, in a single scan."""
    checks = _quality_checks()
    flags = struct(*(check.alias(name) for name, check in checks.items()))
    flagged_df = apply_cleaning_rules(customers.withColumn("before", flags)).withColumn(
        "after", flags
    )
    stage_metrics = (
        struct(
            lit(stage).alias("stage"),
            count("*").alias("customer_count"),
            *(count_if(col(stage)[name]).alias(name) for name in checks),
        )
        for stage in ("before", "after")
    )
    return flagged_df.agg(array(*stage_metrics).alias("stages")).select(
        inline("stages")
    )


def phone_length_profile(customers: DataFrame) -> DataFrame:
    """Return the distribution of phone number lengths, ignoring fractional parts."""
    truncated_df = customers.withColumns(strip_phone_fraction())
    return truncated_df.groupBy(_phone_length().alias("contact_length")).agg(
        count("*").alias("customer_count"),
        F.min("contact_number").alias("min_number"),
        F.max("contact_number").alias("max_number"),
    )


def name_preview(customers: DataFrame) -> DataFrame:
    """Return customers with an incomplete full name, along with names parsed from their email."""
    incomplete_df = customers.withColumns(split_full_name()).filter(_is_name_missing())
    return incomplete_df.select(
        "customer_id",
        "email_address",
        *(col(name).alias(f"split_{name}") for name in _parse_names_from_email()),
        *(
            value.alias(f"email_{name}")
            for name, value in _parse_names_from_email().items()
        ),
    )


def email_preview(customers: DataFrame) -> DataFrame:
    """Return the email addresses that cleaning would change, along with their cleaned values."""
    cleaned_email = complete_email()["email_address"].alias("cleaned_address")
    return customers.filter(_is_email_suffix_missing()).select(
        "customer_id", "email_address", cleaned_email
    )


def phone_preview(customers: DataFrame) -> DataFrame:
    """Return the phone numbers that cleaning would change or leave too long, with the reason."""
    raw_phone = col("stored_number")
    phone = col("contact_number")
    reason = (
        when(raw_phone.isNotNull() & phone.isNull(), "no_digits")
        .when(_phone_length() < PHONE_LENGTH, "too_short")
        .when(_phone_length() > PHONE_LENGTH, "too_long")
        .when(phone != raw_phone, "fraction")
    )
    return (
        customers.withColumns({"stored_number": phone, **strip_phone_fraction()})
        .withColumns({"fault": reason, **default_short_phone()})
        .filter(col("fault").isNotNull())
        .select("customer_id", "fault", raw_phone, phone.alias("cleaned_number"))
    )


def _apply(customers: DataFrame, rule: Callable[[], ColumnUpdates]) -> DataFrame:
    """Apply a rule and flag the changed rows in a boolean column named after the rule."""
    updates = rule()
    is_changed = reduce(
        or_, (~value.eqNullSafe(col(name)) for name, value in updates.items())
    )
    return customers.withColumns({**updates, rule.__name__: is_changed})


def _quality_checks() -> dict[str, Column]:
    first_name = empty_to_null(col("first_name"))
    last_name = empty_to_null(col("last_name"))
    phone = col("contact_number")
    return {
        "missing_name": first_name.isNull() | last_name.isNull(),
        "any_name": first_name.isNotNull() | last_name.isNotNull(),
        "email_without_com": _is_email_suffix_missing(),
        "contact_with_fraction": shortest_text(phone).contains("."),
        "contact_short": _phone_length() < PHONE_LENGTH,
        "contact_long": _phone_length() > PHONE_LENGTH,
        "contact_null": phone.isNull(),
    }


def _parse_names_from_email() -> ColumnUpdates:
    local_part = before_first(col("email_address"), "@")
    dotted_name = when(local_part.contains("."), local_part)
    return {
        "first_name": before_first(dotted_name, "."),
        "last_name": after_first(dotted_name, "."),
    }


def _is_name_missing() -> Column:
    return col("first_name").isNull() | col("last_name").isNull()


def _is_email_suffix_missing() -> Column:
    return ~col("email_address").rlike(f"(?i){re.escape(EMAIL_SUFFIX)}")


def _phone_length() -> Column:
    return length(shortest_text(col("contact_number")))
