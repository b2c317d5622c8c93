"""ORC storage for token ids, sorted by document id.

ORC stores the ids with its integer run-length encoding, in stripes that Spark reads in parallel.
Each stripe has a row index and a Bloom filter on ``doc_id``, so document lookups skip the files,
stripes and row groups that cannot match.

A store is a directory with two tables. ``tokens`` has one file per shard and one row per document;
``shards`` has one row per file, with its offset in the global token stream, and is written last.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from millrace.llm.corpus import select_utf8_texts
from millrace.llm.tasks import Batches, map_batches, split_batches_by_size
from millrace.llm.tokenizer import Encoder, broadcast_encoder

_TOKEN_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start long"
_ENCODE_BATCH_BYTES = 256 << 10


def write_tokens(
    documents: DataFrame,
    path: str,
    vocabulary: str | None = None,
    end_id: int = 0,
    stripe_bytes: int = 8 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize documents, append ``end_id`` to each and write a new store. Fails if one exists.

    ``index_stride`` is the number of documents per entry of the row index and the Bloom filter.

    Every row is stored. Null ids sort first, and rows with the same id are adjacent. A null or
    empty text encodes to just ``end_id``, long texts are not truncated, and empty input produces
    an empty store. Extra columns are ignored regardless of their names.
    """
    spark = documents.sparkSession
    # The extra sort keys break ties between duplicate ids and let them span multiple shards.
    sort_keys = ["doc_id", "text_hash", "origin"]
    sorted_texts = (
        select_utf8_texts(documents)
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encode = partial(
        _encode_shard, encoder=broadcast_encoder(spark, vocabulary, end_id)
    )
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        # Rows are large, so the writer must check the stripe size more often than by default.
        "orc.rows.between.memory.checks": 100,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens = map_batches(sorted_texts, encode, _TOKEN_SCHEMA)
    tokens.write.options(**orc_options).orc(f"{path}/tokens", compression="zstd")

    shard_sizes = (
        _read_token_rows(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    shards = spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")
    start = col("shard_start") + col("shard_offset")
    return (
        _read_token_rows(spark, path)
        .join(broadcast(shards), "shard")
        .select("doc_id", start.alias("start"), "n_tokens", "ids")
    )


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")


def _encode_shard(batches: Batches, encoder: Callable[[], Encoder]) -> Batches:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in split_batches_by_size(batches, "text", _ENCODE_BATCH_BYTES):
        ids, counts = encoder().encode(batch["text"])
        offsets = np.append(0, np.cumsum(counts))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard, np.int32),
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": counts,
                "ids": pa.ListArray.from_arrays(offsets, ids.astype(np.int32)),
            }
        )
        tokens_written += len(ids)
