"""Quality filtering by weak supervision.

Each rule votes good, votes bad or abstains based on simple text metrics. Rule accuracies are
estimated from the votes on all documents (``label_model``), and a document is kept if it is likely
to be good. Unlike in a filter where all rules must pass, a single negative vote can be outweighed.
Metrics are computed once with built-in Spark functions, and the texts are never shuffled.

Every row is scored separately, regardless of its id. A null text is treated as empty, so it has no
words and fails. A text of n words takes O(n log n) time, and empty input yields empty output.
Additional columns may have any names.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    contains,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from millrace.llm.corpus import WHITESPACE, text_or_empty, words
from millrace.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from millrace.llm.scratch import store


@dataclass(frozen=True)
class QualityRule:
    """Two SQL predicates on the ``compute_text_metrics`` columns. Abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    QualityRule("length", "n_words >= 100", "n_words < 50"),
    QualityRule(
        "word_length",
        "word_chars > 3 * n_words AND word_chars < 7 * n_words",
        "word_chars < 2.5 * n_words OR word_chars > 10 * n_words",
    ),
    QualityRule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "letters",
        "n_non_letters < 0.1 * word_chars",
        "n_non_letters > 0.3 * word_chars",
    ),
    QualityRule(
        "real_words", "n_letterless < 0.05 * n_words", "n_letterless > 0.2 * n_words"
    ),
    QualityRule(
        "function_words",
        "n_short_words > 0.15 * n_words",
        "n_short_words < 0.06 * n_words",
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.4 * n_lines"
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    QualityRule(
        "sentences",
        "n_ended_lines > 0.7 * n_lines",
        "n_ended_lines < 0.2 * (n_lines - 2)",
    ),
)
# Documents this short or this repetitive are rejected regardless of the rule votes.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_SENTENCE_ENDS = '.!?…。"”»'
# Limits the vote patterns collected to the driver to at most 3 ** _MAX_RULES.
_MAX_RULES = 12


def assess_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each ``doc_id`` with its text metrics, ``base_failed``, ``kept`` and ``quality``.

    ``quality`` is the probability that the document is good, and must be at least ``threshold``
    for it to be kept.
    """
    return _score_documents(
        compute_text_metrics(documents, col("doc_id")), rules, threshold
    )


def filter_by_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that ``assess_quality`` marks as kept, preserving all columns."""
    scored = _score_documents(
        compute_text_metrics(documents, struct("*").alias("document")), rules, threshold
    )
    return scored.filter("kept").select("document.*")


def compute_text_metrics(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return ``passthrough_col`` and the following counts for each text.

    ``n_words``, ``word_chars``: words, and the code points in them.
    ``n_symbols``, ``n_non_letters``: characters in ``#*$%&|<>``, and non-letters within words.
    ``n_letterless``, ``n_short_words``: words with no letters, and words of one to three letters.
    ``n_lines``: non-blank lines.
    ``n_dup_lines``, ``n_ended_lines``: lines that duplicate an earlier line, and lines that end
    with terminal punctuation.
    ``n_repeat_words``: words covered by trigrams that occur more than once in the text.
    """
    text, word_list, lines, normalized_text = map(
        col, ("text", "words", "lines", "spaced")
    )
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: _strip_trailing_whitespace(line) != ""
    )
    tokenized = (
        documents.select(passthrough_col, text_or_empty().alias("text"))
        .withColumns({"words": words(text), "lines": non_blank_lines})
        .withColumn("spaced", concat_ws(" ", lit(""), word_list))
        .withColumn("keys", _sorted_trigram_keys(word_list))
        .withColumn("triples", _find_candidate_trigrams(col("keys"), word_list))
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(normalized_text, lit(pattern))

    def ends_sentence(line: Column) -> Column:
        return contains(
            lit(_SENTENCE_ENDS), right(_strip_trailing_whitespace(line), lit(1))
        )

    counts = {
        "n_words": size(word_list),
        "word_chars": length(normalized_text) - size(word_list),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(col("triples")),
        "n_non_letters": count_matches(r"[^a-z \p{L}\p{M}]"),
        "n_letterless": count_matches(r" [^\p{L} ]++(?![^ ])"),
        "n_short_words": count_matches(r" \p{L}{1,3}+(?![^ ])"),
        "n_lines": size(lines),
        "n_ended_lines": size(F.filter(lines, ends_sentence)),
    }
    return tokenized.select(
        tokenized[0], *(counts[name].cast("long").alias(name) for name in counts)
    )


def fit_rules(metrics: DataFrame, rules: Sequence[QualityRule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all documents in ``metrics``."""
    if len(rules) > _MAX_RULES:
        raise ValueError(f"At most {_MAX_RULES} rules can be weighed at once.")
    pattern_counts = metrics.groupBy(
        *(rule.vote().alias(rule.name) for rule in rules)
    ).count()
    return fit_label_model(
        {row[:-1]: row[-1] for row in pattern_counts.collect()}, len(rules)
    )


def _score_documents(
    metrics: DataFrame, rules: Sequence[QualityRule], threshold: float
) -> DataFrame:
    metrics = store(metrics, "measures")
    model = fit_rules(metrics, rules)
    log_odds = lit(model.prior_log_odds)
    for rule, accuracy in zip(rules, model.accuracies):
        evidence = lit([accuracy.evidence(vote) for vote in (BAD, ABSTAIN, GOOD)])
        log_odds += evidence[rule.vote() - BAD]
    quality = 1 / (1 + exp(-log_odds))
    base_failed = expr(BASE_FAILURE)
    return metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= threshold),
            "quality": quality,
        }
    )


def _strip_trailing_whitespace(line: Column) -> Column:
    return rtrim(line, lit(WHITESPACE))


def _sorted_trigram_keys(word_list: Column) -> Column:
    """Return sorted trigram keys, packed into longs as (hash << 32) + position for fast sorting."""

    def encode_key(third_word: Column, position: Column) -> Column:
        trigram_hash = F.hash(word_list[position], word_list[position + 1], third_word)
        return shiftleft(trigram_hash.cast("long"), 32) + position

    return sort_array(transform(F.slice(word_list, 3, size(word_list)), encode_key))


def _find_candidate_trigrams(keys: Column, word_list: Column) -> Column:
    """Return trigrams that share a hash, with their positions, sorted so duplicates are adjacent."""

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        prev_diff, next_diff = (
            shiftright(key.bitwiseXOR(get(keys, index + n)), 32) for n in (-1, 1)
        )
        return (prev_diff == 0) | (next_diff == 0)

    def get_trigram(key: Column) -> Column:
        position = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            F.slice(word_list, position + 1, 3).alias("words"), position.alias("place")
        )

    return sort_array(transform(F.filter(keys, has_duplicate_hash), get_trigram))


def _count_words_in_repeats(trigrams: Column) -> Column:
    def equals_next(index: Column) -> Column:
        return get(trigrams, index)["words"] == get(trigrams, index + 1)["words"]

    def get_word_positions(index: Column) -> Column:
        starts = [trigrams[index]["place"], trigrams[index + 1]["place"]]
        return array(*(start + offset for start in starts for offset in range(3)))

    repeat_indices = F.filter(sequence(lit(0), size(trigrams)), equals_next)
    return size(array_distinct(flatten(transform(repeat_indices, get_word_positions))))
