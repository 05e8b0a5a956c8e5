"""Format chat turns as training text, with the spans used to compute the loss."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    row_number,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from meterlake.llm.chat_template import ChatTemplate, unescape
from meterlake.llm.expressions import text_or_empty
from meterlake.operators.joins import broadcast_if_small
from meterlake.scratch import materialize

_RENDERED_SCHEMA = "text STRING, loss_spans ARRAY<STRUCT<start BIGINT, end BIGINT>>"

_INSTRUCT_SOURCE = """
{{- bos -}}
{%- for message in messages -%}
    {%- if message.role == "user" -%}
        [INST]{{ message.text }}[/INST]
    {%- elif message.role == "assistant" -%}
        [ANSWER]{% generation %}{{ message.text }}{% endgeneration %}{{ eos }}
    {%- else -%}
        [ROLE]{{ message.role }}[/ROLE]{{ message.text + eos }}
    {%- endif -%}
{%- endfor -%}
{%- if add_generation_prompt -%} [ANSWER] {%- endif -%}
"""
_INSTRUCT_CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[ANSWER]",
    "[ROLE]",
    "[/ROLE]",
)
_INSTRUCT_TURN_PATTERN = re.compile(
    r"(?:\[(INST|ANSWER)\]|\[ROLE\](.*?)\[/ROLE\])(.*?)(?:\[/INST\]|</s>)", re.DOTALL
)
_INSTRUCT_ROLES = {"INST": "user", "ANSWER": "assistant"}


def build_instruct_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build a template that delimits every turn and role, with loss on assistant text only."""
    constants = {
        "bos": "<s>",
        "eos": "</s>",
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(_INSTRUCT_SOURCE, _INSTRUCT_CONTROL_STRINGS, constants)


def parse_instruct_turns(rendered_text: str) -> list[tuple[str, str]]:
    """Parse text rendered with build_instruct_template into a (role, text) pair per turn."""
    return [
        (_INSTRUCT_ROLES.get(marker) or unescape(role), unescape(text))
        for marker, role, text in _INSTRUCT_TURN_PATTERN.findall(rendered_text)
    ]


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, max_turns: int = 1024
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows into `text` and `loss_spans` per conv_id.

    Conversations longer than `max_turns` are split into `n_parts` rows with a zero-based `part`
    index. Parts can be rendered by separate tasks and concatenate to the full text. Each row has
    its own `n_turns`, and its spans are code point offsets into that row's text.

    Turns are sorted by turn number (nulls last), then role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, rows with a null conv_id form a single
    conversation, and other columns are ignored.
    """
    message = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        make_valid_utf8(text_or_empty("role")).alias("role"),
        make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    messages_df = turns_df.select(
        struct("conv_id").alias("conversation"), message.alias("message")
    )
    parts_df = (
        _with_conversation_parts(messages_df, max_turns)
        .groupBy("conversation", "part", "length")
        .agg(sort_array(collect_list("message")).alias("messages"))
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_RENDERED_SCHEMA))

    @arrow_udf(_RENDERED_SCHEMA)
    def render(*columns: pa.Array) -> pa.Array:
        rendered_parts = [
            template.render(*(value.as_py() for value in row)) for row in zip(*columns)
        ]
        return pa.array(rendered_parts, arrow_type)

    rendered_part = render("messages", col("part") * max_turns, "length").alias("page")
    n_turns = size("messages").cast("long").alias("n_turns")
    n_parts = coalesce(ceil(col("length") / max_turns), lit(1)).alias("n_parts")
    rendered_df = parts_df.select(
        "conversation.conv_id", "part", n_parts, n_turns, rendered_part
    )
    return rendered_df.select("conv_id", "part", "n_parts", "n_turns", "page.*")


def _with_conversation_parts(messages_df: DataFrame, max_turns: int) -> DataFrame:
    """Add each message's `part` index and conversation `length` (null unless it is split)."""
    lengths_df = messages_df.groupBy("conversation").agg(count("*").alias("length"))
    oversized_df = materialize(lengths_df.where(col("length") > max_turns))
    single_part_cols = {"part": lit(0).cast("long"), "length": lit(None).cast("long")}
    if oversized_df.isEmpty():
        return messages_df.withColumns(single_part_cols)
    oversized_df = broadcast_if_small(oversized_df)

    # Rank within blocks of turn numbers to limit skew; only block counts go to a single task.
    block_number = floor(col("message.turn") / max_turns).alias("number")
    blocks_df = messages_df.join(oversized_df, "conversation").withColumn(
        "block", struct("message.unnumbered", block_number)
    )
    running_count = F.sum("count").over(
        Window.partitionBy("conversation").orderBy("block")
    )
    block_counts_df = blocks_df.groupBy("conversation", "block").count()
    offsets_df = block_counts_df.select(
        "conversation", "block", (running_count - col("count")).alias("offset")
    )
    rank = row_number().over(
        Window.partitionBy("conversation", "block").orderBy("message")
    )
    part = floor((col("offset") + rank - 1) / max_turns)
    multi_part_df = blocks_df.join(offsets_df, ["conversation", "block"]).withColumn(
        "part", part
    )
    single_part_df = messages_df.join(
        oversized_df, "conversation", "left_anti"
    ).withColumns(single_part_cols)
    return single_part_df.unionByName(multi_part_df.drop("block", "offset"))
