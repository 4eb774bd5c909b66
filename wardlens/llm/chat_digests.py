"""Audit formatted conversations with digests computed from the rendered output alone."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm.chat import parse_instruct_turns
from wardlens.llm.templates import unescape

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 256


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Parse ``format_conversations`` output rendered with ``INSTRUCT`` into one digest row per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is order-dependent, so the parts of a
    long conversation are shuffled to one partition and sorted; they are streamed, never loaded all at once.
    """
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_rows(batches), key=lambda part: part["conv_id"])
        for rows in batched(
            (_digest_conversation(*conversation) for conversation in conversations),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    single_part = parts.where(F.col("n_parts") == 1)
    multi_part = (
        parts.where(F.col("n_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.mapInArrow(compute_digests, schema).unionByName(
        multi_part.mapInArrow(compute_digests, schema)
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _digest_conversation(conv_id: object, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in parse_instruct_turns(part["formatted"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
