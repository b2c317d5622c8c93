"""Job metrics collection and reporting."""

import logging
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

Report = dict[str, Any]

_log = logging.getLogger("millrace")


def report_metrics(job_name: str, **metrics: Any) -> Report:
    """Log a job's metrics and return them."""
    _log.info("%s: %s", job_name, metrics)
    return metrics


class Tally:
    """Counts rows during a write using Spark observations, avoiding an extra scan."""

    def __init__(self) -> None:
        self._watched: list[tuple[Observation, list[str]]] = []

    def watch(
        self, rows: DataFrame, count_name: str, **metric_exprs: Column
    ) -> DataFrame:
        """Observe the row count as ``count_name`` and sum each named numeric or boolean expression.

        Call this after the last shuffle: only in the final stage does Spark count a retried
        task once.
        """
        observation = Observation()
        self._watched.append((observation, [count_name, *metric_exprs]))
        sums = [
            F.sum(expr.cast("bigint")).alias(name)
            for name, expr in metric_exprs.items()
        ]
        return rows.observe(observation, count("*").alias(count_name), *sums)

    def counts(self) -> dict[str, int]:
        """Return the observed counts. Call this after the write completes."""
        return {
            name: _get_observed_metrics(observation).get(name) or 0
            for observation, metric_names in self._watched
            for name in metric_names
        }


def _get_observed_metrics(observation: Observation) -> dict[str, int]:
    try:
        return observation.get
    except Py4JJavaError as error:
        # When Spark prunes an empty plan branch, it also drops that branch's observation.
        # PySpark then hits an AssertionError while fetching the metrics.
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        return {}
