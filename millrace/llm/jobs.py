"""Corpus operators exposed as CLI jobs. The CLI reads their inputs from Parquet files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.llm import (
    chat,
    exact_dedup,
    html_extraction,
    language_id,
    mixing,
    near_dedup,
    packing,
    quality,
    substring_dedup,
    token_store,
)
from millrace.llm.near_meetings import SimilarityConfig


def extract_pages(pages: DataFrame, sample_pages: int = 300) -> DataFrame:
    """Extract the main text of web pages, with a labeller trained on a sample of them."""
    labeller = html_extraction.train_labeller(pages, sample_pages)
    return html_extraction.extract_main_text(pages, labeller)


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict each document's language, training on labelled documents with a ``lang`` column."""
    return language_id.predict_languages(
        documents, language_id.learn_prototypes(labelled)
    )


def filter_quality(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep documents whose rule-based probability of being good is at least ``threshold``."""
    return quality.filter_by_quality(documents, threshold=threshold)


def drop_near_copies(
    documents: DataFrame, threshold: float = 0.8, bands: int = 32, band_slots: int = 6
) -> DataFrame:
    """Keep one document per near-duplicate cluster. A lower threshold needs shorter bands."""
    config = SimilarityConfig(threshold, bands=bands, band_slots=band_slots)
    return near_dedup.drop_near_duplicates(documents, config)


def mix_sources(
    documents: DataFrame,
    sources: Sequence[str],
    weights: Sequence[float],
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Sample the given sources by weight, targeting ``budget`` times the corpus word count."""
    return mixing.sample_mixture(
        documents, dict(zip(sources, weights, strict=True)), budget, max_epochs, seed
    )


def format_chats(turns: DataFrame, speaker: str = "role") -> DataFrame:
    """Render each dialogue once for every speaker as the assistant, with a loss mask."""
    return chat.render_speaker_perspectives(turns, speaker)


JOBS = {
    "extract-pages": extract_pages,
    "identify-languages": identify_languages,
    "filter-quality": filter_quality,
    "drop-copies": exact_dedup.drop_duplicates,
    "drop-near-copies": drop_near_copies,
    "remove-repeats": substring_dedup.remove_repeats,
    "list-repeats": substring_dedup.repeated_stretches,
    "mix-sources": mix_sources,
    "format-chats": format_chats,
    "pack": packing.pack,
    "write-tokens": token_store.write_tokens,
    "read-tokens": token_store.read_tokens,
}
