"""Render multi-party dialogues as training examples, one from each participant's perspective.

The selected participant is rendered as `assistant` and everyone else as a named `user`. The loss
mask covers only the assistant's turns. Texts are shuffled once, then expanded per participant.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    explode_outer,
    floor,
    isnull,
    octet_length,
    size,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from listenlake.llm.columns import null_to_empty
from listenlake.llm.workers import prepare_workers
from listenlake.operators.joins import lookup
from listenlake.operators.ranking import with_running_total
from listenlake.sources.scratch import MaterializationScope, materialize

_SPAN_TYPE = pa.struct({"turn": pa.int64(), "start": pa.int32(), "end": pa.int32()})
_EXAMPLE_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})
_MARKUP_BYTES = 64


@dataclass(frozen=True)
class ChatFormat:
    """Chat template: the message delimiters and the role that identifies system messages."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_role: str = "system"

    def render(self, messages: Sequence[dict], participant: str | None) -> dict:
        """Render `text` with `participant` as the assistant, plus `loss_spans` for their turns."""
        rendered, spans, offset = [], [], 0
        for message in messages:
            is_assistant = participant is not None and message["role"] == participant
            header = f"{self.start}{'assistant' if is_assistant else self._other(message['role'])}\n"
            body = self._defused(message["text"]) + self.end
            start = offset + len(header)
            if is_assistant:
                spans.append(
                    {"turn": message["turn"], "start": start, "end": start + len(body)}
                )
            rendered.append(f"{header}{body}\n")
            offset += len(rendered[-1])
        return {"text": "".join(rendered), "loss_spans": spans}

    def _other(self, role: str | None) -> str:
        if role == self.system_role:
            return "system"
        if role is None:
            return "user"
        return f"user name={self._defused(json.dumps(role, ensure_ascii=False))}"

    def _defused(self, content: str) -> str:
        """Escape delimiters by inserting a space, so content cannot open or close a message."""
        for delimiter in (self.start, self.end):
            content = content.replace(delimiter, f"{delimiter[0]} {delimiter[1:]}")
        return content


def render_speaker_examples(
    turns: DataFrame, chat_format: ChatFormat = ChatFormat(), part_bytes: int = 1 << 20
) -> DataFrame:
    """Render one example per conversation and speaker from `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, `participant`, `n_turns`, the rendered `text`, and the loss mask as
    `loss_spans`: one 0-based, end-exclusive code point range per participant turn, covering its
    content and closing delimiter. Conversations larger than `part_bytes` are split at turn
    boundaries into parts of roughly that size, numbered upwards from 0. Each part is rendered for
    the speakers who appear in it.

    Messages are deduplicated and ordered by turn (nulls last), then by role and text. Null text is
    treated as empty, and a null role is an anonymous user who gets no example. Rows with a null
    `conv_id` form one conversation. If there is no eligible speaker, the messages are rendered once
    with a null participant and no spans.
    """
    prepare_workers(turns.sparkSession)

    @arrow_udf(from_arrow_type(_EXAMPLE_TYPE))
    def render(dialogues: pa.Array, participants: pa.Array) -> pa.Array:
        examples = map(
            chat_format.render, dialogues.to_pylist(), participants.to_pylist()
        )
        return pa.array(examples, _EXAMPLE_TYPE)

    message = struct(
        isnull("turn").alias("unnumbered"),
        col("turn").cast("long").alias("turn"),
        "role",
        null_to_empty("text").alias("text"),
    )
    messages = _with_part_numbers(
        turns.select("conv_id", message.alias("message")), part_bytes
    )
    dialogue = sort_array(collect_set("message")).alias("messages")
    roles = array_distinct("messages.role")
    speakers = F.filter(roles, lambda role: role != chat_format.system_role)
    return (
        messages.groupBy("conv_id", "part")
        .agg(dialogue)
        .withColumn("participant", explode_outer(speakers))
        .withColumns(
            {"n_turns": size("messages"), "example": render("messages", "participant")}
        )
        .select("conv_id", "part", "participant", "n_turns", "example.*")
    )


def _with_part_numbers(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each message a `part` based on the cumulative size of the preceding messages.

    Only oversized conversations are sorted, using range partitioning to spread them across tasks.
    """
    message_bytes = octet_length("message.text").cast("long") + _MARKUP_BYTES
    # Wrap the id in an array for a null-safe join key: an array containing null equals itself.
    keyed = messages.withColumn("conversation", array("conv_id"))
    totals = keyed.groupBy("conversation").agg(F.sum(message_bytes).alias("total"))
    with MaterializationScope() as scope:
        oversized_keys = scope.keep(
            totals.where(col("total") > part_bytes).select("conversation")
        )
        oversized = lookup(keyed, oversized_keys, "conversation", "left_semi").select(
            "conversation", "message"
        )
        partitioned = oversized.distinct().repartitionByRange("conversation", "message")
        partitioned = scope.keep(partitioned.withColumn("run", spark_partition_id()))
        cumulative = with_running_total(
            partitioned, ["conversation"], col("run"), ["message"], message_bytes
        )
        part = floor((col("running_total") - message_bytes) / part_bytes).alias("part")
        overflow_parts = materialize(
            cumulative.select("conversation", "message", part).where("part > 0")
        )
    return lookup(keyed, overflow_parts, ["conversation", "message"]).fillna(0, "part")
