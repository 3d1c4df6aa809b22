"""Lossless formatting of conversations as training text with a loss mask."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendloom.llm.chat_grammar import (
    INSTRUCTION_TEMPLATE,
    ChatSyntaxError,
    ChatTemplate,
    Turn,
    unescape_content,
)
from spendloom.llm.tables import sanitize_text
from spendloom.primitives.ordering import OrderedGroups

# Fixed overhead added to each turn's size, so that empty turns also count towards the part size.
_TURN_OVERHEAD_CHARS = 32

# Maximum number of rows held as Python objects at a time. The byte limit lowers it for large rows.
_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 4 << 20

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_last": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGEST_OR_PART_SCHEMA = pa.unify_schemas([_DIGEST_SCHEMA, _PART_SCHEMA])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        step = min(
            _MAX_BATCH_ROWS, len(batch) * _MAX_BATCH_BYTES // (batch.nbytes + 1) + 1
        )
        for start in range(0, len(batch), step):
            yield from batch[start : start + step].to_pylist()


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for row in rows:
        buffer.append(row)
        buffered_chars += len(row.get("text") or "")
        if len(buffer) == _MAX_BATCH_ROWS or buffered_chars >= _MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _map_rows_in_arrow(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: _rows_to_batches(func(_rows(batches)), schema),
        from_arrow_schema(schema),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` into each conversation's `text` and `loss_spans`.

    The spans are code point offsets, reported by the parser, that cover the content of turns in `trained_roles`. A
    conversation longer than `part_chars` is split into several rows at turn boundaries; concatenating their texts in
    `part` order restores it. The first part is number 0, and `is_last` marks the last.

    A null role or text is treated as empty. Rows with a null `conv_id` form one conversation, and a null `turn` sorts
    first. Ties on `turn` are broken by role and text, and duplicate rows are kept as separate turns.
    """

    def format_part(part: dict) -> dict:
        source_turns = [Turn(turn["role"], turn["text"]) for turn in part["turns"]]
        text = "".join(map(template.render, source_turns))
        parsed = template.parse(text)
        if [turn for turn, _, _ in parsed] != source_turns:
            raise ChatSyntaxError(
                f"Conversation {part['conv_id']} does not read back as it was written"
            )
        spans = [
            {"start": start, "end": end}
            for turn, start, end in parsed
            if turn.role in trained_roles
        ]
        return part | {"text": text, "loss_spans": spans}

    conv_id = col("conv_id").cast("bigint")
    sanitized_turns = turns.select(
        concat_ws("", conv_id).alias("conversation"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    turn_size = length("text").cast("bigint") + length("role") + _TURN_OVERHEAD_CHARS
    ordered = OrderedGroups.of(
        sanitized_turns, ["conversation"], ["turn", "role", "text"]
    )
    turns_with_offsets = (
        ordered.with_total_before("before", turn_size)
        .with_next("followed", lit(True))
        .rows
    )
    sorted_turns = sort_array(collect_list(struct("before", "role", "text")))
    parts = (
        turns_with_offsets.groupBy(
            "conversation", expr(f"before div {part_chars:d}").alias("part")
        )
        .agg(sorted_turns.alias("turns"), bool_or(isnull("followed")).alias("is_last"))
        .select(
            col("conversation").try_cast("bigint").alias("conv_id"),
            "part",
            "is_last",
            "turns",
        )
    )
    return _map_rows_in_arrow(parts, lambda rows: map(format_part, rows), _PART_SCHEMA)


def compute_conversation_digests(
    parts: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and return one audit row of counts and SHA-256 digests for each.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_sha256` and `loss_chars` cover
    the unescaped text in the loss spans. Single-part conversations are hashed map-side, so their text is not shuffled.
    Partial digests cannot be merged, so the parts of a longer one are shuffled to one partition and hashed as a stream.
    """

    def compute_digest(conv_id: int | None, conv_parts: Iterable[dict]) -> dict:
        turns_sha = hashlib.sha256()
        loss_sha = hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in conv_parts:
            parsed = template.parse(part["text"])
            loss_text = "".join(
                unescape_content(part["text"][span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_sha.update(
                "".join(f"{turn.role}\n{turn.text}\n" for turn, _, _ in parsed).encode()
            )
            loss_sha.update(loss_text.encode())
            counts["n_turns"] += len(parsed)
            counts["loss_chars"] += len(loss_text)
            counts["formatted_chars"] += len(part["text"])
        return counts | {
            "conv_id": conv_id,
            "turns_sha256": turns_sha.hexdigest(),
            "loss_sha256": loss_sha.hexdigest(),
        }

    def hash_single_part(rows: Iterator[dict]) -> Iterator[dict]:
        for part in rows:
            yield (
                compute_digest(part["conv_id"], [part])
                if part["part"] == 0 and part["is_last"]
                else part
            )

    def hash_multi_part(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            first = next(group)
            yield (
                first
                if first["part"] is None
                else compute_digest(conv_id, chain([first], group))
            )

    digests_and_parts = _map_rows_in_arrow(
        parts.select(_PART_SCHEMA.names), hash_single_part, _DIGEST_OR_PART_SCHEMA
    )
    return _map_rows_in_arrow(
        digests_and_parts.repartition("conv_id").sortWithinPartitions(
            "conv_id", "part"
        ),
        hash_multi_part,
        _DIGEST_SCHEMA,
    )
