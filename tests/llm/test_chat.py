"""Test chat formatting on synthetic conversations."""

import hashlib
import random
from itertools import compress

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import frame, prose
from whalewake.llm.bpe import tokenizer_path
from whalewake.llm.chat import (
    ChatTemplate,
    audit_examples,
    format_conversations,
    span_mask,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*TEMPLATE.markers, *TEMPLATE.reserved, *"\\<>/\n é😀", "turn"])
).map("".join)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("byte_bpe_50k.json")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_audit(turns) -> tuple:
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), digest(transcript), len(assistant_text), digest(assistant_text)


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_escaping_prevents_turn_injection(turns):
    rendered, _ = TEMPLATE.render(turns, ())
    assert TEMPLATE.parse(rendered) == turns
    assert [rendered.count(marker) for marker in TEMPLATE.markers] == [len(turns)] * 3
    assert "<|endoftext|>" not in rendered


@given(st.lists(st.integers(1, 4)), st.lists(st.integers(0, 40)))
def test_span_mask_marks_overlapping_tokens(token_lengths, boundaries):
    offsets = np.cumsum([0, *token_lengths])
    boundaries = sorted(boundaries)
    spans = list(zip(boundaries[::2], boundaries[1::2]))
    token_spans = zip(offsets, offsets[1:])
    expected = [
        any(max(a, start) < min(b, end) for a, b in spans) for start, end in token_spans
    ]
    assert span_mask(offsets, spans).tolist() == expected


@pytest.mark.parametrize(("on_end", "end"), [(False, ""), (True, "</turn>")])
def test_input_ids_and_loss_mask_match_rendered_text(spark, path, on_end, end):
    rows = [
        (1, 1, "assistant", " Hi 😀</turn>\n"),
        (1, 0, "user", "a\\b "),
        (1, 2, "assistant", ""),
    ]
    examples_df = format_conversations(
        frame(spark, TURNS_SCHEMA, rows), path, train_on_turn_end=on_end
    )
    (example,) = examples_df.collect()
    assert example.text == (
        "<turn>user<text>a\\\\b </turn>"
        "<turn>assistant<text> Hi 😀<\\/turn>\n</turn>"
        "<turn>assistant<text></turn>"
    )
    reference = Tokenizer.from_file(path)
    reference.add_special_tokens(list(TEMPLATE.markers))
    assert example.input_ids == reference.encode(example.text).ids
    target_ids = list(compress(example.input_ids, example.loss_mask))
    assert (
        reference.decode(target_ids, skip_special_tokens=False)
        == f" Hi 😀<\\/turn>\n{end}{end}"
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, path):
    long_text = prose(random.Random(0), 200_000)
    rows = [
        (1, None, "assistant", "last\\"),
        (1, 5, "assistant", "b"),
        (1, 5, "assistant", "b"),
        (1, 5, "assistant", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
    ]
    turns = frame(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "0 part", "0 key", "0 size"
    )
    audit_rows = audit_examples(format_conversations(turns, path)).collect()
    messages = [("assistant", text) for text in ("a", "b", "b", "last\\")]
    assert {row.conv_id: row[1:5] for row in audit_rows} == {
        1: expected_audit([("", ""), *messages]),
        None: expected_audit([("assistant", long_text)]),
    }


def test_splits_large_conversation_into_bounded_parts_losslessly(
    spark, path, no_broadcast
):
    rng = random.Random(1)
    messages = [
        (rng.choice(["user", "assistant"]), prose(rng, 9) + "\\") for _ in range(500)
    ]
    rows = [(7, turn, *message) for turn, message in enumerate(messages)] + [
        (8, 0, *messages[0])
    ]
    turns = frame(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
    (unsplit,) = format_conversations(turns, path).filter("conv_id = 7").collect()
    examples_df = format_conversations(turns, path, part_bytes=2_000)
    parts = examples_df.filter("conv_id = 7").orderBy("part").collect()
    assert max(len(part.text) for part in parts) < 2_200
    for column in ("text", "input_ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit[column]
        )
    audit_by_id = {
        row.conv_id: row[1:5] for row in audit_examples(examples_df).collect()
    }
    assert audit_by_id == {7: expected_audit(messages), 8: expected_audit(messages[:1])}


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turn_end="<end<")
