"""Staff jobs on the ``employees`` and ``department_budgets`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.plans import staff
from millrace.sources.csv_files import read_headerless_csv, write_csv
from millrace.sources.tables import read_table
from millrace.sources.text_files import write_json_arrays
from millrace.streaming import hires
from millrace.workspace import new_scratch_path

_FILES_PER_CORE_AND_BATCH = 16


def adult_department_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append adult employees and their departments to a new CSV directory and read them back."""
    output_path = new_scratch_path(spark, "adults")
    departments_df = staff.get_distinct_departments(_read_budgets(spark, data_dir))
    staff.export_adult_employees(
        spark, _read_employees(spark, data_dir), departments_df, output_path
    )
    schema = (
        "employee_name string, age bigint, department_id bigint, department_name string"
    )
    return read_headerless_csv(spark, output_path, schema)


def employee_budget_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each employee to their department's budget, first three offices and authorizer."""
    budgets_df = staff.read_budgets(spark, _write_budget_files(spark, data_dir))
    return staff.employee_budget_paths(_read_employees(spark, data_dir), budgets_df)


def budgets_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested budget documents into one row per office and authorizer."""
    return staff.flatten_budgets(spark, _write_budget_files(spark, data_dir))


def employee_budgets_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee, budget, office and authorizer."""
    employees_df = _read_employees(spark, data_dir)
    return staff.employee_budgets_flat(employees_df, _read_budgets(spark, data_dir))


def department_budget_per_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's yearly budget per adult employee."""
    return staff.budget_per_head(
        _read_employees(spark, data_dir), _read_budgets(spark, data_dir)
    )


def hiring_window_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute windows in which a department hired more than one person."""
    return staff.hiring_windows(_read_employees(spark, data_dir))


def stream_large_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all hire files and return every group of simultaneous hires."""
    table_path = new_scratch_path(spark, "teams")
    checkpoint_path = new_scratch_path(spark, "progress")
    max_files = _FILES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    input_path = _write_hire_files(spark, data_dir)
    hires.keep_large_teams(
        spark, input_path, table_path, checkpoint_path, files_per_batch=max_files
    ).awaitTermination()
    return hires.read_large_teams(spark, table_path)


def stream_large_teams_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized groups of simultaneous hires from the append-mode CSV sink."""
    return _run_large_teams_append_stream(spark, data_dir, window=None)


def stream_hiring_windows_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized ten-minute windows with multiple hires from the append-mode CSV sink."""
    teams_df = _run_large_teams_append_stream(spark, data_dir, window="10 minutes")
    return teams_df.withColumnRenamed("hire_timestamp", "window_start")


def _run_large_teams_append_stream(
    spark: SparkSession, data_dir: str, window: str | None
) -> DataFrame:
    output_path = new_scratch_path(spark, "teams")
    checkpoint_path = new_scratch_path(spark, "progress")
    input_path = _write_hire_files(spark, data_dir)
    hires.append_large_teams(
        spark, input_path, output_path, checkpoint_path, window=window
    ).awaitTermination()
    return hires.read_appended_teams(spark, output_path)


def _read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def _read_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "department_budgets")


def _write_budget_files(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "budget-files")
    write_json_arrays(_read_budgets(spark, data_dir), path)
    return path


def _write_hire_files(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "hire-files")
    hires_df = _read_employees(spark, data_dir).withColumnRenamed(
        "employee_name", "name"
    )
    write_csv(hires_df.select(*StructType.fromDDL(hires.HIRE_SCHEMA).names), path)
    return path
