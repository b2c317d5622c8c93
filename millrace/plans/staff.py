"""Transformations for employees, departments and nested department budget documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    inline,
    lit,
    try_divide,
    window,
)

from millrace.operators.flatten import flatten
from millrace.operators.joins import balanced_join
from millrace.sources.csv_files import append_headerless_csv
from millrace.sources.tables import Rows, as_table
from millrace.sources.text_files import read_json_arrays

# Minimum age of an adult employee, and the placeholder for a missing budget authorizer.
ADULT_AGE = 18
NO_CTO = "no CTO registered"

# Schemas for in-memory employee and department rows, and for budget documents.
EMPLOYEE_SCHEMA = "department_id bigint, employee_name string, age bigint"
DEPARTMENT_SCHEMA = "department_id bigint, department_name string"
BUDGET_SCHEMA = (
    "department_id bigint, department_name string, budget bigint, budget_period string, "
    "offices array<struct<cost_center: struct<budget_status: string, office: string>>>, "
    "budget_authorizer array<struct<cto: struct<last_name: string, name: string, office: string>>>"
)


def read_budgets(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read JSON files that each contain one array of budget documents."""
    return read_json_arrays(spark, path, BUDGET_SCHEMA, quarantine_path)


def flatten_budgets(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read and flatten budget files into one row per budget, office and authorizer.

    Malformed JSON files are quarantined if ``quarantine_path`` is set; otherwise the job fails.
    """
    return flatten(read_budgets(spark, path, quarantine_path))


def get_distinct_departments(budgets: DataFrame) -> DataFrame:
    """Return the distinct IDs and names of departments that have a budget."""
    return budgets.select("department_id", "department_name").distinct()


def get_adult_employees(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return adult employees with the department name looked up from ``departments``."""
    adults_df = employees.filter(_is_adult()).select(
        "employee_name", "age", "department_id"
    )
    department_names_df = departments.select("department_id", "department_name")
    joined_df = balanced_join(adults_df, department_names_df, ["department_id"])
    return joined_df.select(*adults_df.columns, "department_name")


def export_adult_employees(
    spark: SparkSession,
    employees: DataFrame | Rows,
    departments: DataFrame | Rows,
    output_path: str,
    view: str = "dept_employees",
) -> None:
    """Register adult employees as a temporary view and append them to ``output_path`` as CSV.

    In-memory rows must match ``EMPLOYEE_SCHEMA`` and ``DEPARTMENT_SCHEMA``.
    """
    adults_df = get_adult_employees(
        as_table(spark, employees, EMPLOYEE_SCHEMA),
        as_table(spark, departments, DEPARTMENT_SCHEMA),
    )
    adults_df.createOrReplaceTempView(view)
    append_headerless_csv(adults_df, output_path)


def employee_budget_paths(
    employees: DataFrame, budgets: DataFrame, offices: int = 3
) -> DataFrame:
    """Join employees to department budgets, with each budget's first offices and authorizer.

    Out-of-range array indexes yield nulls. Fields are extracted before the join, once per budget.
    """
    extracted_cols = {}
    for index in range(offices):
        cost_center = get("offices", index)["cost_center"]
        extracted_cols[f"office_{index + 1}"] = cost_center["office"]
        extracted_cols[f"budget_status_{index + 1}"] = cost_center["budget_status"]
    cto = get("budget_authorizer", 0)["cto"]
    for field in ("name", "last_name"):
        extracted_cols[f"cto_{field}"] = coalesce(cto[field], lit(NO_CTO))
    projected_df = budgets.withColumns(extracted_cols).select(
        "department_id", "budget", "budget_period", *extracted_cols
    )
    return _with_department(employees, projected_df).select(
        "employee_name", *projected_df.columns
    )


def employee_budgets_flat(employees: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return one row per employee, department budget, office and authorizer.

    Arrays are exploded after the join to avoid shuffling the expanded rows.
    """
    projected_df = budgets.select(
        "department_id",
        "department_name",
        "budget",
        "budget_period",
        col("offices.cost_center.office").alias("offices_cost_center_office"),
        col("budget_authorizer.cto.name").alias("budget_authorizer_cto_name"),
    )
    return flatten(_with_department(employees, projected_df))


def budget_per_head(employees: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute each department's yearly budget, approved office count and budget per adult employee.

    Duplicate budget documents, offices and employees are counted once.
    """
    yearly_df = budgets.filter(
        col("department_id").isNotNull() & (col("budget_period") == "year")
    )
    totals_df = (
        yearly_df.distinct()
        .groupBy("department_id")
        .agg(F.sum("budget").alias("yearly_budget"))
    )
    office_counts_df = (
        yearly_df.select("department_id", inline("offices.cost_center"))
        .filter(col("budget_status") == "approved")
        .groupBy("department_id")
        .agg(count_distinct("office").alias("approved_offices"))
    )
    adult_counts_df = (
        employees.filter(_is_adult())
        .groupBy("department_id")
        .agg(count_distinct("employee_id").alias("adult_count"))
    )
    return (
        totals_df.join(office_counts_df, "department_id", "left")
        .join(adult_counts_df, "department_id", "left")
        .fillna(0, ["approved_offices", "adult_count"])
        .withColumn("budget_per_head", try_divide("yearly_budget", "adult_count"))
    )


def find_large_teams(hires: DataFrame, time_key: Column) -> DataFrame:
    """Find departments that hired multiple employees at the same time. Supports streaming input.

    ``time_key`` is the expression to group by: either the exact timestamp or a time window.
    """
    hire_counts_df = hires.groupBy("department_name", time_key).agg(
        count("employee_id").alias("employee_count"),
        F.max("hire_timestamp").alias("max_hire_timestamp"),
    )
    return hire_counts_df.filter(col("employee_count") > 1)


def hiring_windows(hires: DataFrame, duration: str = "10 minutes") -> DataFrame:
    """Find the tumbling windows in which a department hired more than one employee."""
    hire_counts_df = find_large_teams(hires, window("hire_timestamp", duration))
    return hire_counts_df.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "window_start"
    )


def _is_adult() -> Column:
    return col("age") >= ADULT_AGE


def _with_department(employees: DataFrame, department_df: DataFrame) -> DataFrame:
    employee_names_df = employees.select("department_id", "employee_name")
    return balanced_join(employee_names_df, department_df, ["department_id"])
