"""Reports on taxi trip records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.reporting import Report, report_metrics


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read trips from a Parquet directory, renaming ``VendorID`` to ``vendor_id`` if present."""
    return spark.read.parquet(path).withColumnRenamed("VendorID", "vendor_id")


def paid_fares(trips: DataFrame, amount_above: float = 1) -> DataFrame:
    """Return the vendor and total amount of trips whose total exceeds ``amount_above``."""
    return trips.filter(col("total_amount") > amount_above).select(
        "vendor_id", "total_amount"
    )


def filter_multi_passenger_trips(
    trips: DataFrame, amount_above: float = 1, passengers_above: int = 2
) -> DataFrame:
    """Return the vendor, pickup time and passenger count of trips that exceed both thresholds."""
    return trips.sparkSession.sql(
        "SELECT vendor_id, tpep_pickup_datetime, passenger_count FROM {trips} "
        "WHERE total_amount > :amount AND passenger_count > :passengers",
        args={"amount": amount_above, "passengers": passengers_above},
        trips=trips,
    )


def report_multi_passenger_trips(
    spark: SparkSession, input_path: str, output_path: str
) -> Report:
    """Write paid trips with more than two passengers, overwriting existing output.

    The reported schema and row count are read back from the output.
    """
    filter_multi_passenger_trips(read_trips(spark, input_path)).write.parquet(
        output_path, "overwrite"
    )
    output_df = spark.read.parquet(output_path)
    return report_metrics(
        "taxi.report_multi_passenger_trips",
        schema=output_df.schema.simpleString(),
        row_count=output_df.count(),
    )
