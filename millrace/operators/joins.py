"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
shuffle, which is not the case when one was just aggregated by the join key. These joins do not
rely on AQE. They salt each hot key on the large side to spread it over several tasks, and
replicate that key's rows on the other side once per salt value.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
)

from millrace.operators.partitions import fits_broadcast, salt
from millrace.workspace import materialize

_ROW_COUNT = "_rows"
_SALT = "_salt"
_SALT_COUNT = "_salt_count"


def balanced_join(
    large: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``large``, whose keys may be skewed, with ``other``. The result matches a plain join.

    If ``other`` is within the broadcast threshold, it is broadcast and ``large`` is not shuffled.
    Otherwise, rows are first counted per key to find hot keys. ``key_source`` is a cheaper
    DataFrame with the same keys as ``large`` to count instead. If ``other`` is a materialized
    aggregate of ``large``, set ``counted_in`` to its per-key row count column to skip the count.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A balanced join cannot keep unmatched rows of the other side: {how}"
        )
    if fits_broadcast(other):
        return large.join(other, list(keys), how)
    if counted_in:
        key_counts = other.select(*keys, col(counted_in).alias(_ROW_COUNT))
    else:
        key_counts = _count_rows_by_key(
            large if key_source is None else key_source, keys
        )
    salter = _SkewedKeySplit(key_counts, keys)
    return (
        salter.scatter(large)
        .join(salter.replicate(other), salter.join_keys, how)
        .drop(_SALT)
    )


@contextmanager
def repeated_join(
    large: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins ``large`` with a DataFrame of one row per key.

    ``large`` is shuffled once and cached until the context exits, so each join shuffles only the
    other side. Cached partitions are recomputed if an executor is lost.
    """
    salter = _SkewedKeySplit(_count_rows_by_key(large, keys), keys)
    cached = salter.scatter(large).repartition(*salter.join_keys).persist()

    def join(other: DataFrame) -> DataFrame:
        replicated = salter.replicate(other).hint("shuffle_hash")
        return cached.join(replicated, salter.join_keys).drop(_SALT)

    try:
        yield join
    finally:
        cached.unpersist()


def _count_rows_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(_ROW_COUNT))


class _SkewedKeySplit:
    """Salting plan for hot keys, i.e. keys with more rows than an average shuffle partition.

    There are always fewer hot keys than partitions, so they are safe to broadcast.
    """

    def __init__(self, key_counts: DataFrame, keys: Sequence[str]) -> None:
        num_partitions = int(
            key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = ceil(
            col(_ROW_COUNT)
            / key_counts.agg(F.sum(_ROW_COUNT)).scalar()
            * num_partitions
        )
        salt_counts = key_counts.select(*keys, num_salts.cast("int").alias(_SALT_COUNT))
        hot_keys = materialize(salt_counts.filter(col(_SALT_COUNT) > 1), "hot-keys")
        self._keys = keys
        self._hot = None if hot_keys.isEmpty() else hot_keys
        self.join_keys = list(keys) if self._hot is None else [*keys, _SALT]

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values."""
        if self._hot is None:
            return df
        salted = self._with_salt_count(df).withColumn(_SALT, salt(df, col(_SALT_COUNT)))
        return salted.drop(_SALT_COUNT)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if self._hot is None:
            return df
        salts = explode(sequence(lit(0), col(_SALT_COUNT) - 1))
        return self._with_salt_count(df).withColumn(_SALT, salts).drop(_SALT_COUNT)

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        key_aliases = {key: f"_hot_{key}" for key in self._keys}
        # Null keys match nothing in the join itself, but an outer join still has to shuffle them.
        condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        return (
            df.join(
                broadcast(self._hot.withColumnsRenamed(key_aliases)), condition, "left"
            )
            .drop(*key_aliases.values())
            .withColumn(_SALT_COUNT, coalesce(_SALT_COUNT, lit(1)))
        )
