"""Conversations as training text, with the parts a model should learn to say."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm.chat_template import Template

TURN, SAYS, DONE = "<|turn|>", "<|says|>", "<|done|>"

CONTROLS = (TURN, SAYS, DONE, "<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
"""Strings with a meaning to this format or to common models; escaped inside texts."""

CHAT_TEMPLATE = (
    "{% for message in messages %}<|turn|>{{ message.role }}<|says|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text }}{% endgeneration %}"
    "{% else %}{{ message.text }}{% endif %}<|done|>\n{% endfor %}"
)

_MESSAGES = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_conversations(
    conversations: DataFrame, template: str = CHAT_TEMPLATE, controls: tuple[str, ...] = CONTROLS
) -> DataFrame:
    """One training text per conversation.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role``
    and ``text``; other columns are ignored. Rows are ordered by turn (null
    first), then role and text, so repeated turns have a fixed order and all
    stay; null roles and texts are empty. Returns ``conv_id``, ``formatted``
    and ``learned``, the start and end in code points of each generated part.
    """
    Template(template, controls)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = Template(template, controls)
        for batch in batches:
            pages = [compiled.render(messages=m.as_py()) for m in batch["messages"]]
            spans = [[{"start": a, "end": b} for a, b in learned] for _, learned in pages]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([p[0] for p in pages], pa.string()), pa.array(spans, _SPANS)],
                ["conv_id", "formatted", "learned"],
            )

    turn = F.struct(
        F.col("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    grouped = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("messages")
    )
    return grouped.mapInArrow(run, "conv_id long, formatted string, learned array<struct<start: long, end: long>>")


def read_conversations(formatted: DataFrame, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """Turns and learned texts read back from texts in the format of ``CHAT_TEMPLATE``.

    Returns ``conv_id``, ``formatted``, ``messages`` (role and text of each
    turn, escapes undone) and ``learned_text``, all learned parts in order
    with nothing between.
    """
    turn = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(DONE)}\n", re.DOTALL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Template("", controls).escaper.restore
        for batch in batches:
            texts = batch["formatted"].to_pylist()
            messages = [[{"role": restore(r), "text": restore(t)} for r, t in turn.findall(text)] for text in texts]
            learned = [
                "".join(restore(text[s["start"] : s["end"]]) for s in spans)
                for text, spans in zip(texts, batch["learned"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["formatted"], pa.array(messages, _MESSAGES), pa.array(learned, pa.string())],
                ["conv_id", "formatted", "messages", "learned_text"],
            )

    return formatted.select("conv_id", "formatted", "learned").mapInArrow(
        run,
        "conv_id long, formatted string, messages array<struct<role: string, text: string>>, learned_text string",
    )
