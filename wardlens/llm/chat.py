"""Format conversations for training and mark the spans used to compute the loss."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardlens.llm.expressions import or_empty
from wardlens.llm.frames import PassthroughFrame
from wardlens.llm.templates import ChatTemplate, unescape
from wardlens.operators.ordering import running_sum, sorted_blocks

INSTRUCT = ChatTemplate(
    source="""
        {{- begin }}
        {%- for message in messages %}
            {%- if message.role == "user" -%}
                [INST]{{ message.text }}[/INST]
            {%- elif message.role == "assistant" -%}
                [ANSWER]{% generation %}{{ message.text }}{% endgeneration %}{{ end }}
            {%- else -%}
                [ROLE]{{ message.role }}[TEXT]{{ message.text }}[/TEXT]
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt %}[ANSWER]{% endif -%}
    """,
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[TEXT]",
        "[/TEXT]",
    ),
    constants={"begin": "<s>", "end": "</s>", "add_generation_prompt": False},
)

_INSTRUCT_TURN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]|\[ANSWER\](?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[TEXT\](?P<text>.*?)\[/TEXT\]",
    re.DOTALL,
)


def parse_instruct_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse text rendered with ``INSTRUCT`` back into ``(role, text)`` pairs."""
    for match in _INSTRUCT_TURN.finditer(formatted):
        role = unescape(match["role"]) if match.lastgroup == "text" else match.lastgroup
        yield role, unescape(match[match.lastgroup])


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, turns_per_part: int = 1024
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one text per conversation.

    Returns ``conv_id``, ``part`` (0-based), ``n_parts``, ``formatted`` and ``loss_spans`` (end-exclusive code
    point offsets into ``formatted``). A conversation is split wherever its turn numbers cross a multiple of
    ``turns_per_part``, and no part exceeds that many turns, so very long conversations are spread across
    tasks. Concatenating the parts in order gives the full text.

    A null role or text is treated as empty, and text is never truncated. Null turn numbers sort last, ties
    are broken by role and text, and duplicate rows are kept as separate turns. Rows with a null id form one
    conversation. Other columns are ignored. Empty input produces empty output.
    """
    render = template.compile()
    output_schema = StructType.fromDDL(
        "formatted string, loss_spans array<struct<start: long, end: long>>"
    )
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def render_parts(
        parts: pa.Array, turn_offsets: pa.Array, turn_totals: pa.Array
    ) -> pa.Array:
        results = [
            render(
                [(turn["role"], turn["text"]) for turn in part.as_py()], offset, total
            )
            for part, offset, total in zip(
                parts, turn_offsets.to_pylist(), turn_totals.to_pylist()
            )
        ]
        return pa.array(results, arrow_type)

    keyed_turns = _key_turns_by_part(
        PassthroughFrame(turns, "conv_id", "turn", "role", "text").rows, turns_per_part
    )
    conversation_window = Window.partitionBy("key.conv_id")
    ordered_window = conversation_window.orderBy("key")
    part_metadata = (
        keyed_turns.groupBy("key")
        .count()
        .select(
            "key",
            (F.row_number().over(ordered_window) - 1).alias("part"),
            F.count("*").over(conversation_window).cast("int").alias("n_parts"),
            (F.sum("count").over(ordered_window) - F.col("count")).alias("first"),
            F.sum("count").over(conversation_window).alias("total"),
        )
    )
    parts = keyed_turns.groupBy("key").agg(
        F.sort_array(F.collect_list("message")).alias("messages")
    )
    return (
        parts.join(part_metadata, "key")
        .withColumn("output", render_parts("messages", "first", "total"))
        .select("key.conv_id", "part", "n_parts", "output.*")
    )


def _key_turns_by_part(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each turn as a ``message`` struct with its part's ``key``. Both sort in conversation order."""
    is_unnumbered = F.isnull("turn").alias("unnumbered")
    message = F.struct(
        is_unnumbered,
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    messages = turns.select("conv_id", "turn", message.alias("message"))
    key = F.struct(
        "conv_id",
        is_unnumbered,
        F.floor(F.col("turn") / turns_per_part).alias("stretch"),
    ).alias("key")
    if (
        not messages.groupBy(key)
        .count()
        .where(F.col("count") > turns_per_part)
        .isEmpty()
    ):
        # Duplicate or null turn numbers made a part too large, so renumber the turns at the cost of a sort.
        salted = messages.withColumn("origin", F.spark_partition_id())
        ranked = sorted_blocks(salted, ["message", "origin"], ["conv_id"]).with_running(
            {"n": running_sum(F.lit(1))}
        )
        messages = ranked.rows.withColumn("turn", F.col("n") - 1)
    return messages.select(key, "message")
