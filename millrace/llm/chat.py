"""Chat formatting that renders a dialogue once per speaker, with that speaker as the assistant.

Each dialogue produces one training example per participant. That participant's turns get the
assistant role, the other participants become named users, and a loss mask covers the assistant's
messages. Only Spark built-in functions are used, and the turns are shuffled once.

Turns are ordered by ``turn``, with nulls last and ties broken by speaker and text. Rows are
deduplicated, null text is treated as empty, and rows with a null ``conv_id`` form one dialogue.
System turns and turns with a null speaker are context only, so a dialogue with no other turns
produces no examples, and neither does an empty table. Very long dialogues are split into parts so
that no task has to hold one in full. Every participant gets every part, including those where they
have no turns, so their parts in order reconstruct the full dialogue. Extra columns are ignored,
regardless of their names.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from millrace.llm.corpus import null_safe_key, text_or_empty
from millrace.llm.scratch import store
from millrace.operators.joins import balanced_join
from millrace.operators.ranking import with_dense_ids

_TURN_ORDER = ["unnumbered", "turn", "speaker", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a message's role, name and content. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_name: str = " name="
    before_content: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"


def render_speaker_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    system_speaker: str = "system",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each dialogue once per speaker, with that speaker as the assistant.

    Expects ``conv_id``, ``turn``, ``text`` and the column named by ``speaker``.

    Returns ``conv_id``, a zero-based ``part``, the ``assistant`` speaker, the ``messages``
    (role, name, content), their rendered ``text``, and ``loss_mask``. The mask lists the
    ``[start, end)`` spans, as zero-based code point offsets, of each assistant message and its
    end-of-turn marker. Offsets are computed from lengths, so delimiters in the content are safe.

    Each part contains at most ``turns_per_part`` turns. Its mask is relative to its own text, and
    is empty if the part has no assistant turns.
    """
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn.")
    normalized_turns = turns.select(
        null_safe_key("conv_id").alias("key"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        col(speaker).cast("string").alias("speaker"),
        text_or_empty().alias("text"),
    )
    examples = _split_dialogues_per_participant(
        normalized_turns, turns_per_part, system_speaker
    ).select(
        col("key.value").alias("conv_id"),
        "part",
        "assistant",
        transform("turns", lambda turn: _build_message(turn, system_speaker)).alias(
            "messages"
        ),
    )
    rendered = transform("messages", lambda message: _render_message(message, template))
    return examples.withColumns(
        {
            "text": array_join(rendered, ""),
            "loss_mask": _build_loss_mask(col("messages"), template),
        }
    )


def _split_dialogues_per_participant(
    turns: DataFrame, size: int, system_speaker: str
) -> DataFrame:
    """Split dialogues into parts, returning one row per ``part`` and participant (``assistant``).

    Only dialogues with more than ``size`` turns need the extra sort and joins.
    """
    long_dialogue_keys = store(
        turns.groupBy("key").count().filter(col("count") > size), "long-dialogues"
    )
    if long_dialogue_keys.isEmpty():
        return _build_single_part_dialogues(turns, system_speaker)
    joined = balanced_join(turns, long_dialogue_keys, ["key"], "left")
    short_dialogues = joined.filter(col("count").isNull()).select(*turns.columns)
    long_dialogues = joined.filter(col("count").isNotNull()).select(*turns.columns)
    return _build_single_part_dialogues(short_dialogues, system_speaker).unionByName(
        _build_multipart_dialogues(long_dialogues, size, system_speaker)
    )


def _build_single_part_dialogues(turns: DataFrame, system_speaker: str) -> DataFrame:
    participants = F.filter(
        array_distinct("turns.speaker"), lambda name: name != system_speaker
    )
    return _collect_turns(turns, lit(0).cast("long")).withColumn(
        "assistant", explode(participants)
    )


def _build_multipart_dialogues(
    turns: DataFrame, size: int, system_speaker: str
) -> DataFrame:
    numbered_turns = with_dense_ids(turns.distinct(), "number", ["key", *_TURN_ORDER])
    start_offsets = store(
        numbered_turns.groupBy("key").agg(F.min("number").alias("first")), "first-turns"
    )
    part_index = floor((col("number") - col("first")) / size)
    parts = _collect_turns(
        balanced_join(numbered_turns, start_offsets, ["key"]), part_index
    )
    speakers = numbered_turns.select(
        "key", col("speaker").alias("assistant")
    ).distinct()
    participants = store(
        speakers.filter(col("assistant") != system_speaker), "participants"
    )
    return balanced_join(parts, participants, ["key"], key_source=numbered_turns)


def _collect_turns(turns: DataFrame, part_index: Column) -> DataFrame:
    sorted_turns = sort_array(collect_set(struct(*_TURN_ORDER)))
    return (
        turns.withColumn("part", part_index)
        .groupBy("key", "part")
        .agg(sorted_turns.alias("turns"))
    )


def _build_message(turn: Column, system_speaker: str) -> Column:
    role = (
        when(turn["speaker"] == col("assistant"), "assistant")
        .when(turn["speaker"] == system_speaker, "system")
        .otherwise("user")
    )
    name = when(role == "user", turn["speaker"])
    return struct(role.alias("role"), name.alias("name"), turn["text"].alias("content"))


def _render_header(message: Column, template: ChatTemplate) -> Column:
    role_and_name = concat_ws(template.before_name, message["role"], message["name"])
    return concat(
        lit(template.before_role), role_and_name, lit(template.before_content)
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    suffix = lit(template.end_of_turn + template.separator)
    return concat(_render_header(message, template), message["content"], suffix)


def _build_loss_mask(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["position"] + length(_render_header(message, template))
        end = start + length(message["content"]) + len(template.end_of_turn)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == "assistant", extended_spans).otherwise(
            acc["spans"]
        )
        return struct(
            (end + len(template.separator)).alias("position"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_value = struct(lit(0).alias("position"), empty_spans.alias("spans"))
    return aggregate(
        messages, initial_value, accumulate_spans, lambda acc: acc["spans"]
    )
