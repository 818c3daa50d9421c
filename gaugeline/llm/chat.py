"""Format conversations for training with any chat template, and compute their loss masks.

A template is treated as an opaque function from messages to a string. Diffing the output for
consecutive prefixes of a conversation shows what each turn added. Rendering the turn with two
placeholder texts shows which part of that is its content. The output is never searched for special
tokens, so a message that imitates one cannot shift the mask.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, floor
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_TURNS = 512

_EXAMPLE_SCHEMA = (
    "conv_id long, block long, part long, text string, rewrites_history boolean, "
    "turns array<struct<role: string, start: long, end: long, "
    "content_start: long, content_end: long, loss: boolean>>"
)
_BATCH_CHARS = 1 << 22


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str
    text: str


Template = Callable[[Sequence[Message]], str]


class ChatMLTemplate:
    """Renders each message as ``<|im_start|>role``, newline, text, ``<|im_end|>``, newline.

    Roles and texts are escaped by adding a backslash wherever ``<`` and ``|`` are separated by zero
    or more backslashes. This prevents special token injection, and removing one backslash restores
    the original.
    """

    independent_turns = True

    _START, _END = "<|im_start|>", "<|im_end|>\n"
    _TO_ESCAPE, _ESCAPED = re.compile(r"<(?=\\*\|)"), re.compile(r"<\\(?=\\*\|)")

    def __call__(self, messages: Sequence[Message]) -> str:
        return "".join(
            f"{self._START}{self._escape_role(role)}\n{self.escape(text)}{self._END}"
            for role, text in messages
        )

    def escape(self, text: str) -> str:
        """Escape anything in ``text`` that looks like a special token."""
        return self._TO_ESCAPE.sub(r"<\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return self._ESCAPED.sub("<", text)

    def parse(self, formatted: str) -> list[Message]:
        """Parse a ChatML string back into messages."""
        messages = []
        for turn in formatted.split(self._START)[1:]:
            role, _, text = self.unescape(turn.removesuffix(self._END)).partition("\n")
            messages.append(
                Message(role.replace("%0A", "\n").replace("%25", "%"), text)
            )
        return messages

    def _escape_role(self, role: str) -> str:
        return self.escape(role.replace("%", "%25").replace("\n", "%0A"))


@dataclass(frozen=True)
class Span:
    """Code point offsets of a turn and its content in formatted text. End offsets are exclusive."""

    role: str
    start: int
    end: int
    content_start: int
    content_end: int
    loss: bool

    def moved(self, offset: int) -> "Span":
        """Return a copy of this span shifted by ``offset`` code points."""
        bounds = self.start, self.end, self.content_start, self.content_end
        return Span(self.role, *(bound + offset for bound in bounds), self.loss)


class Example(NamedTuple):
    """A training example: formatted text and the spans of the turns it covers."""

    text: str
    turns: list[Span]
    rewrites_history: bool


def _common_prefix_length(first: str, second: str) -> int:
    """Find the length of the common prefix using binary search."""
    low, high = 0, min(len(first), len(second))
    if first[:high] == second[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (
            (middle, high) if first[low:middle] == second[low:middle] else (low, middle)
        )
    return low


def _content_bounds(
    prefix: Sequence[Message], rendered: str, template: Template
) -> range:
    """Locate the last message's content in ``rendered``, the template output for ``prefix``."""
    probe_a, probe_b = (
        template([*prefix[:-1], prefix[-1]._replace(text=text)]) for text in "01"
    )
    header_end = _common_prefix_length(probe_a, probe_b)
    reversed_tail = probe_a[header_end:][::-1]
    start = min(header_end, _common_prefix_length(probe_a, rendered))
    suffix_len = min(
        _common_prefix_length(reversed_tail, text[::-1])
        for text in (probe_b[header_end:], rendered[start:])
    )
    return range(start, len(rendered) - suffix_len)


def render_examples(
    messages: Sequence[Message], template: Template, loss_roles: Collection[str]
) -> Iterator[Example]:
    """Render a conversation turn by turn. Every turn gets a span in exactly one example.

    Yields a single example unless a new turn changes how an earlier turn's content is rendered.
    In that case, the text so far is emitted as its own example, and the next one includes the
    rewritten history as context only. Each turn is thus trained on as the model would generate it.
    """
    previous, spans, rewrites_history = "", [], False
    for count, message in enumerate(messages, 1):
        rendered = template(messages[:count])
        prefix_len = _common_prefix_length(previous, rendered)
        if prefix_len < len(previous):
            rewrites_history = True
            if prefix_len < spans[-1].content_end:
                yield Example(previous, spans, rewrites_history)
                spans = []
            else:
                spans[-1] = replace(spans[-1], end=prefix_len)
        content = _content_bounds(messages[:count], rendered, template)
        start = min(prefix_len, content.start)
        loss = message.role in loss_roles
        spans.append(
            Span(message.role, start, len(rendered), content.start, content.stop, loss)
        )
        previous = rendered
    if spans:
        yield Example(previous, spans, rewrites_history)


def _iter_batches(
    items: Iterable, size_fn: Callable, max_items: int, max_size: int
) -> Iterator[list]:
    """Yield consecutive batches within both limits. An oversized item gets its own batch."""
    batch, total_size = [], 0
    for item in items:
        if batch and (len(batch) == max_items or total_size + size_fn(item) > max_size):
            yield batch
            batch, total_size = [], 0
        batch.append(item)
        total_size += size_fn(item)
    if batch:
        yield batch


def _cut(
    example: Example, rows: Iterator[dict], max_turns: int, max_chars: int
) -> Iterator[tuple[int | None, Example]]:
    """Split ``example`` into size-limited ``(block, chunk)`` pairs, consuming one row per turn."""
    for block, block_turns in groupby(
        zip(example.turns, rows), lambda pair: pair[1]["block"]
    ):
        for chunk in _iter_batches(
            block_turns, lambda pair: len(pair[1]["text"]), max_turns, max_chars
        ):
            spans = [span for span, _ in chunk]
            start = (
                0 if spans[0] is example.turns[0] else min(span.start for span in spans)
            )
            text = example.text[start : spans[-1].end]
            turns = [s.moved(-start) for s in spans]
            yield block, example._replace(text=text, turns=turns)


def format_conversations(
    turns: DataFrame,
    template: Template = ChatMLTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
    max_chars: int = 1 << 20,
) -> DataFrame:
    """Convert conversations into training examples, each with its ``conv_id`` and ``text``.

    The ``turns`` output column has one :class:`Span` per turn; the loss mask covers the content of
    spans marked ``loss``. ``rewrites_history`` is true if adding a turn changed earlier template
    output. Most conversations produce one example. When there are several, order them by ``block``
    (nulls last) and ``part``.

    Each turn is rendered with its full history and only the output is chunked, so the chunks
    concatenate to the full examples. A conversation is therefore processed by a single task, in
    time quadratic in its length. A template that simply concatenates independently rendered turns
    can set ``independent_turns = True``. Its chunks need no history and can be built in any task.

    Null roles and texts become empty strings, and rows with a null conversation id form one
    conversation. Rows are sorted by turn (nulls last), role and text. Duplicate rows are kept as
    repeated turns. Empty input produces no examples, and extra columns are ignored.

    Args:
        turns: DataFrame with ``conv_id``, an integer ``turn``, ``role`` and ``text``.
        template: Any function that maps a list of messages to formatted text.
        loss_roles: Roles whose content contributes to the loss.
        max_turns: Number of turn indices per output block. No turns are dropped.
        max_chars: Maximum message characters per chunk of a block. A turn is never split.
    """
    schema = StructType.fromDDL(_EXAMPLE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    # Ignore an inherited independent_turns flag, since a subclass may add a header.
    template_attrs = {**vars(type(template)), **getattr(template, "__dict__", {})}
    independent_turns = template_attrs.get("independent_turns", False)
    partition_keys = ["conv_id", "block"] if independent_turns else ["conv_id"]

    def render_chunks(rows: Iterator[dict]) -> Iterator[tuple[int | None, Example]]:
        if independent_turns:
            segments = _iter_batches(
                rows, lambda row: len(row["text"]), max_turns, max_chars
            )
        else:
            segments = [list(rows)]
        for segment in segments:
            messages = [Message(row["role"], row["text"]) for row in segment]
            row_iter = iter(segment)
            for example in render_examples(messages, template, loss_roles):
                yield from _cut(example, row_iter, max_turns, max_chars)

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (conv_id, *_), group_rows in groupby(
            rows, lambda row: [row[key] for key in partition_keys]
        ):
            for block, chunks in groupby(render_chunks(group_rows), itemgetter(0)):
                for part, (_, example) in enumerate(chunks):
                    row_key = {"conv_id": conv_id, "block": block, "part": part}
                    yield row_key | example._asdict() | {
                        "turns": list(map(vars, example.turns))
                    }

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_batches(
            iter_examples(batches), lambda row: len(row["text"]), 4096, _BATCH_CHARS
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    normalized_df = turns.select(
        col("conv_id").cast("long"),
        floor(col("turn") / max_turns).cast("long").alias("block"),
        "turn",
        col("role").cast("string"),
        col("text").cast("string"),
    ).fillna("", ["role", "text"])
    sort_cols = "conv_id", asc_nulls_last("block"), "turn", "role", "text"
    sorted_df = normalized_df.repartition(*partition_keys).sortWithinPartitions(
        *sort_cols
    )
    return sorted_df.drop("turn").mapInArrow(format_partition, schema)
