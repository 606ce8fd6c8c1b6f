"""Convert conversations into training examples with token-aligned loss masks.

Each conversation is rendered in full and encoded once, with token offsets. The sorted spans of the
assistant's messages are then mapped to those offsets by binary search. The template's markers are
special tokens, so no token crosses a message boundary and the mask is exact.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, groupby, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewake.llm.bpe import broadcast_codec
from whalewake.llm.texts import list_array, text_or_empty
from whalewake.operators.joins import SkewJoiner
from whalewake.operators.ordering import with_running_totals
from whalewake.runtime import CountedFrame

PART_BYTES = 4 << 20

_EXAMPLE_SCHEMA = (
    "text string, input_ids array<int>, offsets array<int>, loss_mask array<boolean>"
)
_AUDIT_COLUMN_TYPES = {
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
    "n_tokens": "long",
    "loss_tokens": "long",
}


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``<turn>role<text>text</turn>``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each marker and of the tokenizer's ``reserved`` strings. This prevents a text from injecting
    a turn, and removing the added backslashes restores the original.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        special_tokens = (*self.markers, *self.reserved)
        first_chars = {token[:1] for token in special_tokens}
        invalid = (
            len(token) < 2 or "\\" in token or first_chars & set(token[1:])
            for token in special_tokens
        )
        if any(invalid) or any(
            a.startswith(b) for a, b in permutations(special_tokens, 2)
        ):
            raise ValueError(
                "control strings must differ, and not overlap or hold a backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for token in (*self.markers, *self.reserved):
            text = text.replace(token, f"{token[0]}\\{token[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[tuple[str, str]], trained_roles: Collection[str]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the byte spans of the trained roles' texts."""
        rendered, spans = bytearray(), []
        for role, text in turns:
            rendered += (
                f"{self.turn_start}{self.escape(role)}{self.text_start}".encode()
            )
            start = len(rendered)
            rendered += self.escape(text).encode()
            if role in trained_roles:
                spans.append((start, len(rendered)))
            rendered += self.turn_end.encode()
        return rendered.decode(), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into one ``(role, text)`` pair per turn."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in rendered.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    train_on_turn_end: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Build one example per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``is_whole``, the rendered ``text``, its ``input_ids``, their
    UTF-8 byte ``offsets`` (one more than there are ids), and the ``loss_mask``. The mask is true
    for the texts of the ``trained_roles`` and, with ``train_on_turn_end``, for the marker after
    each. The tokenizer must be lossless; the three markers are appended to its vocabulary.

    Rows are ordered by ``turn``, nulls last, then by role and text; duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. A conversation larger than ``part_bytes`` is split at turn boundaries rather
    than sent to a single task. Concatenating its parts in ``part`` order gives the exact example.
    """
    get_codec = broadcast_codec(turns.sparkSession, tokenizer_file, template.markers)
    suffix_bytes = len(template.turn_end.encode()) if train_on_turn_end else 0

    @F.arrow_udf(_EXAMPLE_SCHEMA)
    def build_examples(roles: pa.Array, texts: pa.Array) -> pa.Array:
        encoder = get_codec()
        rendered = []
        ids = []
        offsets = []
        masks = []
        for conv_roles, conv_texts in zip(
            roles.to_pylist(), texts.to_pylist(), strict=True
        ):
            text, spans = template.render(
                zip(conv_roles, conv_texts, strict=True), trained_roles
            )
            token_ids, token_offsets = encoder.encode_with_offsets(text)
            rendered.append(text)
            ids.append(token_ids)
            offsets.append(token_offsets)
            masks.append(
                span_mask(
                    token_offsets, [(start, end + suffix_bytes) for start, end in spans]
                )
            )
        columns = [
            pa.array(rendered, pa.string()),
            list_array(ids, np.int32),
            list_array(offsets, np.int32),
            list_array(masks, np.bool_),
        ]
        return pa.StructArray.from_arrays(
            columns, ["text", "input_ids", "offsets", "loss_mask"]
        )

    marker_bytes = len("".join(template.markers).encode())
    return (
        _group_turns(turns, part_bytes, marker_bytes)
        .withColumn("example", build_examples("turns.role", "turns.text"))
        .select("conv_id", "part", "is_whole", "example.*")
    )


def span_mask(offsets: np.ndarray, spans: Sequence[tuple[int, int]]) -> np.ndarray:
    """Flag the tokens that overlap a span; token ``i`` covers ``offsets[i]`` to the next offset."""
    starts, ends = (
        np.array([span for span in spans if span[0] < span[1]], int).reshape(-1, 2).T
    )
    token_starts = np.searchsorted(offsets[1:], starts, side="right")
    token_ends = np.searchsorted(offsets[:-1], ends, side="left")
    mask = np.zeros(len(offsets) - 1, bool)
    for start, end in zip(token_starts, token_ends, strict=True):
        mask[start:end] = True
    return mask


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted examples and compute counts and checksums for each conversation.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text of tokens selected by the loss mask.
    Hashing is order-dependent, so all parts of a long conversation stream through a single task.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.columns, strict=True) for batch in batches
        )
        conversations = groupby(rows, key=lambda row: row[0])
        audit_rows = (
            (conv_id, *_audit_conversation(parts, template))
            for conv_id, parts in conversations
        )
        for chunk in batched(audit_rows, 1_000):
            arrays = [pa.array(column) for column in zip(*chunk, strict=True)]
            yield pa.record_batch(arrays, ["conv_id", *_AUDIT_COLUMN_TYPES])

    column_types = {
        "conv_id": examples.schema["conv_id"].dataType.simpleString(),
        **_AUDIT_COLUMN_TYPES,
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    projected = examples.select(
        "conv_id", "text", "offsets", "loss_mask", "part", "is_whole"
    )
    multipart = projected.filter("not is_whole").repartition("conv_id")
    ordered = projected.filter("is_whole").union(
        multipart.sortWithinPartitions("conv_id", "part")
    )
    return ordered.drop("part", "is_whole").mapInArrow(audit_partition, schema)


def _group_turns(turns: DataFrame, part_bytes: int, marker_bytes: int) -> DataFrame:
    """Collect the sorted ``turns`` of each conversation, splitting oversized ones into parts."""
    rows = turns.select(
        "conv_id",
        F.isnull("turn").alias("unplaced"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    ).withColumns(
        {
            "key": F.xxhash64("conv_id"),
            "size": F.octet_length("role") + F.octet_length("text") + marker_bytes,
        }
    )
    sort_cols = ["unplaced", "turn", "role", "text"]

    def collect_turns(df: DataFrame, is_whole: bool) -> DataFrame:
        sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns")
        return df.groupBy("conv_id", "part").agg(
            F.lit(is_whole).alias("is_whole"), sorted_turns
        )

    sizes = rows.groupBy("key").agg(
        F.count("*").alias("turns"), F.sum("size").alias("size")
    )
    oversized = CountedFrame.of(
        sizes.filter(F.col("size") > part_bytes).select("key", "turns")
    )
    joiner = SkewJoiner(rows, "key", oversized.frame)
    single_part = joiner.join(oversized, "left_anti").withColumn(
        "part", F.lit(0).cast("long")
    )
    if not oversized.size:
        return collect_turns(single_part, True)
    oversized_rows = with_running_totals(
        joiner.join(oversized, "left_semi"), "key", sort_cols, {"reached": "size"}
    )
    multipart = oversized_rows.withColumn(
        "part", F.expr(f"(reached - size) div {part_bytes}")
    )
    return collect_turns(single_part, True).unionByName(collect_turns(multipart, False))


def _audit_conversation(
    parts: Iterable[tuple[pa.Scalar, ...]], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = loss_tokens = 0
    for _, text, offsets, mask in parts:
        rendered = text.as_py()
        mask = mask.values.to_numpy(zero_copy_only=False)
        turns, encoded = template.parse(rendered), rendered.encode()
        span_bounds = offsets.values.to_numpy()[
            np.diff(mask, prepend=False, append=False)
        ]
        loss_text = "".join(
            template.unescape(encoded[a:b].decode())
            for a, b in span_bounds.reshape(-1, 2)
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(rendered)
        n_tokens += len(mask)
        loss_tokens += int(mask.sum())
    turns_digest = turns_hash.hexdigest()
    loss_digest = loss_hash.hexdigest()
    return (
        n_turns,
        turns_digest,
        loss_chars,
        loss_digest,
        formatted_chars,
        n_tokens,
        loss_tokens,
    )
