"""Mix sources according to target weights, with a cap on the epochs per source.

A word budget is allocated to the sources by weight using capped water-filling: a source whose
allocation would exceed ``max_epochs`` epochs is capped, and the excess is redistributed by weight
until no source exceeds its cap. Each document is then included once per whole epoch of its source.
For the final, fractional epoch, documents are sampled in a seeded random order up to the cutoff
that brings the source closest to its target, which is within half a document.

Every row is a separate document, regardless of its id; identical rows get the same copy count. A
null text has no words, and a null source is a regular source that sorts last. Sources with no words
or zero weight are excluded. If all others reach their cap, the mixture stays below the budget.
Empty input yields empty output. Sources are never collected to the driver, so there may be any
number of them. Additional columns may have any names.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    floor,
    inline,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from millrace.llm.corpus import null_safe_key, text_or_empty, words
from millrace.llm.scratch import store
from millrace.operators.joins import balanced_join
from millrace.operators.ranking import with_dense_ids

# Weights keyed by source name, or a sequence of weights cycled over the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]

# Random draws have 63 bits. The top ten split each source into buckets, and only the bucket that
# contains the cutoff of the fractional epoch is ever sorted.
_BUCKET_OFFSET_BITS = 53


def allocate_copies(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mixture of ``budget`` times the corpus word count.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the
    number of words ``taken`` from the document, ``source`` and ``copies``.
    """
    sizes = _compute_document_sizes(documents, seed)
    sizes_with_plan = balanced_join(
        sizes, _build_sampling_plan(sizes, weights, budget, max_epochs), ["key"]
    )
    return sizes_with_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (_copy_count() * col("size")).alias("taken"),
        col("key.value").alias("source"),
        _copy_count().alias("copies"),
    )


def sample_mixture(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each document by its copy count from ``allocate_copies``, preserving all columns."""
    sizes = _compute_document_sizes(documents, seed)
    keyed_documents = documents.select(
        struct("*").alias("document"), *_sampling_columns(seed)
    )
    plan = _build_sampling_plan(sizes, weights, budget, max_epochs)
    copies = array_repeat("document", _copy_count().cast("int"))
    return balanced_join(keyed_documents, plan, ["key"], key_source=sizes).select(
        inline(copies)
    )


def _sampling_columns(seed: int) -> list[Column]:
    draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1)
    return [null_safe_key("source").alias("key"), draw.alias("draw")]


def _compute_document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    word_count = size(words(text_or_empty())).cast("long")
    return store(
        documents.select("doc_id", *_sampling_columns(seed), word_count.alias("size")),
        "sizes",
    )


def _copy_count() -> Column:
    return col("whole_epochs") + (col("draw") <= col("last_draw")).cast("long")


def _build_sampling_plan(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count, whole epochs and fractional-epoch threshold."""
    if budget < 0 or max_epochs < 0:
        raise ValueError("The budget and the number of epochs cannot be negative.")
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    cap = col("source_size") * float(max_epochs)
    sources = store(_assign_weights(sources, weights).withColumn("cap", cap), "sources")
    target = least(col("weight") * _solve_words_per_weight(sources, budget), col("cap"))
    whole_epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    targets = sources.select(
        "key",
        "source_size",
        target.alias("target"),
        whole_epochs.alias("whole_epochs"),
        (target - whole_epochs * col("source_size")).alias("wanted"),
    )
    plan = targets.join(
        _find_sampling_thresholds(sizes, targets.select("key", "wanted")), "key", "left"
    )
    return store(plan.drop("wanted").fillna({"last_draw": -1}), "plan")


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    if is_mapping:
        source_keys = array(
            *(struct(lit(name).cast("string").alias("value")) for name in weights)
        )
        position_or_zero = array_position(source_keys, col("key"))
        return sources.withColumn("weight", lit([0.0, *values])[position_or_zero])
    with_null_flag = sources.withColumn("unnamed", col("key.value").isNull())
    indexed_sources = with_dense_ids(
        with_null_flag, "number", ["unnamed", "key"], first=0
    )
    return indexed_sources.withColumn(
        "weight", lit(values)[col("number") % len(values)]
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the number of words allocated per unit of weight to sources below their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= col("cap")
        capped_words = F.sum(when(is_capped, col("cap")).otherwise(0))
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(budget) - capped_words,
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_budget / uncapped_weight


def _find_sampling_thresholds(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the draw threshold that brings each source's sampled words closest to ``wanted``."""
    bucketed_sizes = sizes.withColumn(
        "stretch", shiftright("draw", _BUCKET_OFFSET_BITS)
    )
    buckets = _compute_remaining_quotas(bucketed_sizes, "stretch", quotas)
    has_cutoff = (col("wanted") > 0) & (col("wanted") <= col("size"))
    cutoff_buckets = store(
        buckets.filter(has_cutoff).select("key", "stretch", "wanted"), "last-stretches"
    )

    cutoff_rows = balanced_join(
        bucketed_sizes, cutoff_buckets, ["key", "stretch"], "left_semi"
    )
    previous_bucket_end = shiftleft("stretch", _BUCKET_OFFSET_BITS) - 1
    threshold = when(2 * col("wanted") > col("size"), col("draw")).otherwise(
        previous_bucket_end
    )
    return (
        _compute_remaining_quotas(cutoff_rows, "draw", cutoff_buckets)
        .groupBy("key")
        .agg(F.max(threshold).alias("last_draw"))
    )


def _compute_remaining_quotas(
    sizes: DataFrame, order_col: str, quotas: DataFrame
) -> DataFrame:
    """Sum ``size`` by source and ``order_col``; ``wanted`` is the quota left before each group."""
    group_sizes = sizes.groupBy("key", order_col).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy(order_col)
    ) - col("size")
    return group_sizes.join(quotas, "key").withColumn(
        "wanted", col("wanted") - preceding_size
    )
