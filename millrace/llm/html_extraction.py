"""Main-text extraction from web pages using a recurrent block labeller.

A page is a sequence of leaves (``html_leaves``). A bidirectional LSTM reads embeddings of each
leaf's tag path and hashed words, so every block is classified in the context of the whole page
(Leonhardt, Anand and Khosla, 2020). It is trained on a bounded sample of automatically labelled
pages (``html_examples``). Extraction then reads each page once, in full, without a shuffle.

Each input row produces one output row, regardless of its ID or URL. Null pages, empty pages and
pages without main text produce an empty string. Malformed and very long pages are parsed to the
end, and empty input produces empty output. Extra columns are ignored regardless of their names.
"""

import pickle
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from millrace.llm.bilstm import NUM_FEATURE_SLOTS, FeatureBags, BiLstm, SequenceFeatures
from millrace.llm.hashing import hash_words
from millrace.llm.html_examples import (
    BOILERPLATE_KIND_BY_SELECTOR,
    generate_synthetic_page,
    label_from_landmarks,
)
from millrace.llm.html_leaves import Leaf, leaves
from millrace.llm.tasks import Batches, map_batches, split_batches_by_size

_BATCH_BYTES = 1 << 20
_LAYOUTS_PER_UPDATE = 5
_MAX_LENGTH_BUCKET = 9


def train_labeller(
    pages: DataFrame, sample_pages: int = 300, updates: int = 500, seed: int = 0
) -> BiLstm:
    """Train on at most ``sample_pages`` full pages, sampled from all pages by a seeded hash."""
    sample = _sample_pages(pages, sample_pages, seed)
    pickled_pages = (
        map_batches(sample, _parse_batches, "leaves binary")
        .toArrow()["leaves"]
        .to_pylist()
    )
    real_pages = list(filter(None, map(pickle.loads, pickled_pages)))
    texts = [leaf.text for page in real_pages for leaf in page if not leaf.link_share]
    examples = [(page, label_from_landmarks(page)) for page in real_pages]
    layout_seeds = range(seed, seed + _LAYOUTS_PER_UPDATE * updates)
    examples += [
        generate_synthetic_page(texts, layout_seed) for layout_seed in layout_seeds
    ]
    labeller = BiLstm(seed=seed)
    labeller.fit(
        [(features(page), labels) for page, labels in examples], updates, seed=seed
    )
    return labeller


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` (one line per block) and ``n_chars`` per page."""
    html_df = pages.select("page_id", "url", _html_as_binary())
    broadcast_labeller = pages.sparkSession.sparkContext.broadcast(labeller)
    schema = html_df.drop("html").schema.add("text", "string")
    text_df = map_batches(
        html_df,
        lambda batches: _extract_batches(batches, broadcast_labeller.value),
        schema,
    )
    return text_df.withColumn("n_chars", length("text").cast("long"))


def predict_main_texts(html_pages: Sequence[str], labeller: BiLstm) -> list[str]:
    """Return the main text of each page in a small batch."""
    pages = list(map(leaves, html_pages))
    is_main = labeller.probabilities(list(map(features, pages))) >= 0.5
    page_masks = np.split(is_main, np.cumsum(list(map(len, pages))))
    return [
        "\n".join(leaf.text for leaf in compress(*page_and_mask))
        for page_and_mask in zip(pages, page_masks)
    ]


def features(page: Sequence[Leaf]) -> SequenceFeatures:
    """Return each leaf's hashed words and structural features: tag path, shape and context."""
    chars_by_container = Counter()
    paths = {leaf.path for leaf in page}
    for leaf in page:
        chars_by_container[leaf.container] += len(leaf.text)
    max_container_chars = max(chars_by_container.values(), default=0)
    common_selectors = (
        frozenset.intersection(*paths) if len(chars_by_container) > 1 else frozenset()
    )

    structural_features = []
    words = []
    prev_depth = 0
    title_depth = None
    for leaf in page:
        if leaf.tag == "h1":
            title_depth = leaf.depth
        elif title_depth is not None and leaf.common_depth < title_depth - 1:
            title_depth = None
        shape_features = _hash_shape_features(
            tag=leaf.tag,
            length=min(len(leaf.text).bit_length(), _MAX_LENGTH_BUCKET),
            links=round(3 * leaf.link_share),
            sentence=leaf.text.endswith((".", "!", "?", "。")),
            up=min(prev_depth - leaf.common_depth, 3),
            down=min(leaf.depth - leaf.common_depth, 3),
            titled=title_depth is not None,
            share=3 * chars_by_container[leaf.container] // max_container_chars,
        )
        structural_features.append(
            _hash_path_features(leaf.path, common_selectors) + shape_features
        )
        words.append(leaf.text.encode().lower().split())
        prev_depth = leaf.depth
    structural_slots = np.fromiter(chain.from_iterable(structural_features), np.int32)
    word_slots = (
        hash_words(list(chain.from_iterable(words))) % NUM_FEATURE_SLOTS
    ).astype(np.int32)
    return SequenceFeatures(
        FeatureBags(structural_slots, _get_bag_sizes(structural_features)),
        FeatureBags(word_slots, _get_bag_sizes(words)),
    )


def _sample_pages(pages: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample the pages with the lowest hashes. Only about ``2 * size`` rows leave their tasks."""
    non_empty_pages = pages.select("page_id", _html_as_binary()).filter(
        length("html") > 0
    )
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "page_id", "html"), 1) / 2.0**63
    return (
        non_empty_pages.filter(sample_key * non_empty_pages.count() < 2 * size)
        .orderBy(sample_key)
        .limit(size)
    )


def _html_as_binary() -> Column:
    return coalesce(col("html"), lit("")).cast("binary").alias("html")


def _decode_html(batch: pa.RecordBatch) -> list[str]:
    return [html.decode(errors="replace") for html in batch["html"].to_pylist()]


def _parse_batches(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "html", _BATCH_BYTES):
        pages = map(leaves, _decode_html(batch))
        yield pa.record_batch({"leaves": list(map(pickle.dumps, pages))})


def _extract_batches(batches: Batches, labeller: BiLstm) -> Batches:
    for batch in split_batches_by_size(batches, "html", _BATCH_BYTES):
        texts = pa.array(predict_main_texts(_decode_html(batch), labeller))
        yield batch.drop_columns("html").append_column("text", texts)


def _get_bag_sizes(bags: Sequence[Sequence]) -> np.ndarray:
    return np.fromiter(map(len, bags), np.int64, len(bags))


@lru_cache(maxsize=4096)
def _hash_path_features(
    path: frozenset[str], everywhere: frozenset[str]
) -> tuple[int, ...]:
    """Hash a tag path's selectors and their boilerplate kinds, which let rare names share weights.

    Selectors common to all leaves (``everywhere``) cannot distinguish between them, so they are
    hashed as separate page-level features.
    """
    local_selectors = path - everywhere
    kinds = {
        f"kind={BOILERPLATE_KIND_BY_SELECTOR[selector]}"
        for selector in local_selectors.intersection(BOILERPLATE_KIND_BY_SELECTOR)
    }
    feature_names = [
        *local_selectors,
        *kinds,
        f"hints={bool(kinds)}",
        *(f"page {selector}" for selector in everywhere),
    ]
    return tuple(sorted(map(_hash_feature, feature_names)))


@lru_cache(maxsize=4096)
def _hash_shape_features(**shape: object) -> tuple[int, ...]:
    return tuple(_hash_feature(f"{name}={value}") for name, value in shape.items())


def _hash_feature(mark: str) -> int:
    return xxhash.xxh3_64_intdigest(mark) % NUM_FEATURE_SLOTS
