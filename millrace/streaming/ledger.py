"""Running totals over a stream of bank statement files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.plans.bank import daily_net_amounts, with_net_value_sgd
from millrace.sources.versioned import VersionedTable
from millrace.streaming.sinks import write_foreach_batch


def keep_daily_totals(
    stream: DataFrame,
    rates: DataFrame,
    table_path: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a versioned table of net amounts per day and currency, with their value in SGD.

    Transactions may be booked arbitrarily late, so there is no watermark. The result scales with
    the number of days rather than transactions, so overwriting it in each micro-batch is cheap.
    """
    table = VersionedTable(stream.sparkSession, table_path)

    def overwrite_totals(totals: DataFrame, _batch_id: int) -> None:
        table.replace(with_net_value_sgd(totals, rates))

    return write_foreach_batch(
        daily_net_amounts(stream), overwrite_totals, progress, every, mode="complete"
    )


def read_daily_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the running daily totals as of the latest micro-batch."""
    return VersionedTable(spark, table_path).read()
