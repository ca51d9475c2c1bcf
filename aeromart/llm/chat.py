"""Format conversations as training text, with the spans on which loss is computed."""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aeromart.llm.batches import sanitize_text, with_computed_columns
from aeromart.llm.templates import compile_template
from aeromart.operators.ordered import nearest, sort_within_groups, total

TURNS_PER_PART = 256

_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"
_CHATML_TURN = re.compile(
    rf"{re.escape(_TURN_START)}(.*?)\n(.*?){re.escape(_TURN_END)}\n", re.S
)
_FORMATTED_SCHEMA = "text string, loss_spans array<struct<start: int, end: int>>"
_ROWS_PER_BATCH = 1000


@dataclass(frozen=True)
class ChatFormat:
    """A chat template (see ``templates``), its constants, and the control tokens to escape.

    To prevent injection, a control token in a text is escaped by inserting a backslash after its
    first character. Existing backslashes there get one more, so escaping is always reversible.
    """

    template: str
    controls: Sequence[str]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        suffixes = "".join(control[1:] for control in self.controls)
        for control in self.controls:
            if len(control) < 2 or "\\" in control or control[0] in suffixes:
                raise ValueError(f"{control!r} is too short, or could overlap another")

    def escape(self, text: str) -> str:
        """Escape every control token in ``text``."""
        return (
            re.sub(self._after_first(""), r"\g<0>\\", text) if self.controls else text
        )

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        if not self.controls:
            return text
        return re.sub(self._after_first(r"\\"), lambda match: match[0][0], text)

    def escape_role(self, role: str) -> str:
        """Escape control tokens and percent-encode newlines so the role stays on one line."""
        return self.escape(role.replace("%", "%25").replace("\n", "%0A"))

    def unescape_role(self, role: str) -> str:
        """Reverse :meth:`escape_role`."""
        return self.unescape(role).replace("%0A", "\n").replace("%25", "%")

    def _after_first(self, escape_pattern: str) -> str:
        split_controls = [
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        ]
        return "|".join(
            rf"{first}{escape_pattern}(?=\\*{rest})" for first, rest in split_controls
        )


CHATML = ChatFormat(
    template=(
        "{% for message in messages %}{{ turn_start + message.role }}\n"
        "{% if message.role == 'assistant' %}"
        "{% generation %}{{ message.text }}{% endgeneration %}"
        "{% else %}{{ message.text }}{% endif %}"
        "{{ turn_end }}\n{% endfor %}"
    ),
    controls=(_TURN_START, _TURN_END),
    constants={"turn_start": _TURN_START, "turn_end": _TURN_END},
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` using ``chat_format``.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: the ``start`` and ``end`` code point
    offsets of the text that the template marks as generated. A conversation with more than
    ``turns_per_part`` turns is split into parts, numbered from 0, whose texts concatenate to the
    full conversation. No task ever holds more than that many turns of a conversation.

    A null role or text is treated as empty, and texts are never truncated. Null turns sort last,
    ties are broken by role and text, and duplicate rows are kept. Rows with a null id form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    render = compile_template(chat_format.template, chat_format.constants)

    def format_parts(parts: pa.Array) -> dict[str, list]:
        renderings = [
            render(
                [
                    (
                        chat_format.escape_role(turn["role"]),
                        chat_format.escape(turn["text"]),
                    )
                    for turn in part
                ],
                part[0]["index"],
                part[-1]["ends"],
            )
            for part in parts.to_pylist()
        ]
        return {
            "text": ["".join(rendering.parts) for rendering in renderings],
            "loss_spans": [rendering.spans for rendering in renderings],
        }

    turns_df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    sorted_turns = sort_within_groups(
        turns_df, ["conv_id"], [F.asc_nulls_last("turn"), "role", "text"]
    )
    indexed_turns = sorted_turns.with_running(
        index=total(F.lit(1)), later=nearest(F.lit(True), ahead=True)
    )
    turn_struct = F.struct(
        "index", "role", "text", F.col("later").isNull().alias("ends")
    )
    part_col = F.floor(F.col("index") / turns_per_part).alias("part")
    parts_df = indexed_turns.rows.groupBy("conv_id", part_col).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )
    return with_computed_columns(
        parts_df, F.col("turns"), format_parts, _FORMATTED_SCHEMA, 4096
    ).drop("turns")


def audit_chatml(formatted_df: DataFrame) -> DataFrame:
    """Parse rendered ``CHATML`` conversations to verify what a model will see.

    Returns, per conversation: ``n_turns``; ``turns_sha256``, over the role, newline, text and
    newline of every turn; ``loss_chars`` and ``loss_sha256``, over the unescaped text in its loss
    spans; and ``formatted_chars``. Digests are order-dependent, so the parts of a conversation are
    streamed through a single task, one at a time.

    Turns that were null are parsed as empty, and texts and conversations are never truncated. Parts
    with a null id form one conversation, and a duplicate part is read twice. Other columns are
    ignored, and empty input produces empty output.
    """
    metrics_schema = StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    schema = StructType([formatted_df.schema["conv_id"], *metrics_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        conversations = groupby(parts, lambda part: part["conv_id"])
        audits = (
            {"conv_id": conv_id, **_audit_conversation(group)}
            for conv_id, group in conversations
        )
        while rows := list(islice(audits, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    parts_df = formatted_df.select("conv_id", "part", "text", "loss_spans").repartition(
        "conv_id"
    )
    return parts_df.sortWithinPartitions("conv_id", "part").mapInArrow(
        audit_partition, schema
    )


def _audit_conversation(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in _CHATML_TURN.findall(part["text"]):
            n_turns += 1
            turns_hash.update(
                f"{CHATML.unescape_role(role)}\n{CHATML.unescape(text)}\n".encode()
            )
        for span in part["loss_spans"]:
            text = CHATML.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
