"""Tests for rendering conversations with each speaker as the assistant. All data is synthetic."""

import pytest

from millrace.llm.chat import ChatTemplate, render_speaker_perspectives
from tests.llm.samples import LONG_TEXT
from tests.support import collect_rows

SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<", ":", ">", "$", "|")


@pytest.fixture
def rotated(documents):
    """Return a function that renders rows as {(conv_id, part, assistant): (text, masked spans)}."""

    def render_examples(rows, **options):
        examples = render_speaker_perspectives(
            documents(rows, SCHEMA), **{"template": SHORT_TEMPLATE, **options}
        )
        return {
            (conv_id, part, speaker): (
                text,
                [text[span["start"] : span["end"]] for span in mask],
            )
            for conv_id, part, speaker, _, text, mask in collect_rows(examples)
        }

    return render_examples


def test_renders_one_example_per_speaker(rotated):
    rows = [
        (1, 3, "cy", "😀 <assistant>no$"),
        (1, 0, "system", "Be kind"),
        (1, 1, "al", "Hi"),
    ]
    rows += [(1, 2, "bo", "Yo"), (1, 4, "al", "Bye")]
    examples = rotated(rows)
    assert list(examples) == [(1, 0, "al"), (1, 0, "bo"), (1, 0, "cy")]
    assert examples[1, 0, "al"] == (
        "<system>Be kind$|<assistant>Hi$|<user:bo>Yo$|"
        "<user:cy>😀 <assistant>no$$|<assistant>Bye$|",
        ["Hi$", "Bye$"],
    )
    assert examples[1, 0, "cy"][1] == ["😀 <assistant>no$$"]


def test_default_template_is_chatml(rotated):
    text, _ = rotated(
        [(1, 0, "al", "Hi"), (1, 1, "bo", "Yo")], template=ChatTemplate()
    )[1, 0, "bo"]
    assert (
        text
        == "<|im_start|>user name=al\nHi<|im_end|>\n<|im_start|>assistant\nYo<|im_end|>\n"
    )


def test_handles_edge_case_rows(rotated):
    rows = [(None, None, "al", "last"), (None, 1, "al", "b"), (None, 1, "al", "a")] * 2
    rows += [(None, 0, None, None), (2, 0, "system", "alone"), (3, 0, "", LONG_TEXT)]
    expected_text = "<user>$|<assistant>a$|<assistant>b$|<assistant>last$|"
    assert rotated(rows) == {
        (None, 0, "al"): (expected_text, ["a$", "b$", "last$"]),
        (3, 0, ""): (f"<assistant>{LONG_TEXT}$|", [f"{LONG_TEXT}$"]),
    }


def test_splits_long_conversation_without_losing_turns(rotated, no_broadcast):
    rows = [(None, n // 500, "abc"[n // 100 % 3], f"{n:03}") for n in range(900)]
    rows += [(7, 0, "a", "")]
    examples = rotated(rows + rows[:50], turns_per_part=100)
    assert {part for conv_id, part, _ in examples if conv_id is None} == set(range(9))
    masked_spans = [span for _, spans in examples.values() for span in spans]
    assert sorted(masked_spans) == sorted(f"{text}$" for *_, text in rows)


def test_concatenated_parts_match_unsplit_conversation_per_speaker(
    rotated, no_broadcast
):
    rows = [(None, n, "abc"[n // 100 % 3], f"{n:03}") for n in range(900)]
    speakers = ["system"] * 100 + ["d"] * 100 + [None] * 100 + ["e"]
    rows += [(1, n, speaker, f"{n:03}") for n, speaker in enumerate(speakers)]
    rows += [(2, 0, "a", "short"), *((3, n, "system", "alone") for n in range(101))]
    split_examples = rotated(rows + rows[:50], turns_per_part=100)
    concatenated = {}
    for conv_id, part, speaker in sorted(
        split_examples, key=lambda example_key: example_key[1]
    ):
        text, spans = concatenated.get((conv_id, 0, speaker), ("", []))
        part_text, part_spans = split_examples[conv_id, part, speaker]
        assert part_text.count("|") <= 100
        concatenated[conv_id, 0, speaker] = (text + part_text, spans + part_spans)
    assert concatenated == rotated(rows, turns_per_part=len(rows))


def test_includes_all_prior_turns_for_late_joining_speaker(rotated):
    rows = [(1, 0, "system", "Be kind"), *((1, n, "al", "Hi") for n in range(1, 512))]
    examples = rotated([*rows, (1, 512, "bo", "Yo")])
    assert examples[1, 0, "bo"] == ("<system>Be kind$|" + "<user:al>Hi$|" * 511, [])
    assert examples[1, 1, "bo"] == ("<assistant>Yo$|", ["Yo$"])
