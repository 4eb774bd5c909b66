"""Reassemble multiline CSV records from lines within each input split.

A quote opens a quoted field only at the start of the field. Each line can therefore be checked independently
for whether it ends inside a quoted field, for both possible initial states (inside or outside quotes). The first
pass reduces each split to the same two flags, which determine the initial state of every split. The second pass
concatenates lines locally and shuffles only the records that cross split boundaries. All lines are shuffled only
when too many splits start mid-record to broadcast their origins.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources.storage import materialize, stage

MAX_RECORD_BYTES = 256 << 20
MAX_BROADCAST_SPLITS = 1_000_000

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_OPENS_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_QUOTE_STAYS_OPEN_PATTERN = (
    rf'{_QUOTED_CONTENT_PATTERN}(?:\z|"[^,]*+,{_OPENS_QUOTE_PATTERN})'
)
_INVALID_CLOSING_QUOTE_PATTERN = rf'{_QUOTED_CONTENT_PATTERN}"(?!,|\r?\z)'

_SPLIT_SUMMARY_SCHEMA = "file string, start long, opens boolean, stays_open boolean, ends_record boolean, bytes long"
_ORIGINS_SCHEMA = "file string, start long, origin long"
_RECORDS_SCHEMA = "file string, start long, origin long, is_header boolean, raw binary"

Split = tuple[str, int]


class UnclosedQuoteError(ValueError):
    """Raised when a quoted field is not closed properly, making later record boundaries ambiguous."""

    def __init__(self, split: Split):
        super().__init__(
            "A quoted field is never closed in {}, around the split at byte {}.".format(
                *split
            )
        )


def has_line_breaks_in_fields(spark: SparkSession, path: str) -> bool:
    """Return whether any field contains a line feed or a carriage return."""
    line = F.col("value")
    has_line_break = (
        line.contains('"') & line.rlike(rf"\A{_OPENS_QUOTE_PATTERN}")
    ) | F.instr(line, "\r").between(1, F.length(line) - 1)
    return not spark.read.text(path, lineSep="\n").filter(has_line_break).isEmpty()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per CSV record with its ``file``, ``is_header`` flag and ``raw`` text, without the line ending."""
    line = F.col("value")
    # Checkpoint to keep splits stable: Spark recomputes them on every read, based on the cluster size.
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("number"),
            line.rlike(rf"\A{_OPENS_QUOTE_PATTERN}").alias("opens"),
            line.rlike(rf"\A{_QUOTE_STAYS_OPEN_PATTERN}").alias("stays_open"),
            line.rlike(rf"\A{_INVALID_CLOSING_QUOTE_PATTERN}").alias("closes_badly"),
            line.cast("binary").alias("line"),
        )
    )
    assembled = _with_origins(lines).mapInArrow(_assemble_records, _RECORDS_SCHEMA)

    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("start", F.col("raw").cast("string").alias("raw")))
    )
    cross_split_records = (
        assembled.filter(F.isnotnull("origin"))
        .groupBy("file", "origin")
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.array_join(sorted_fragments["raw"], "\n").alias("raw"),
        )
    )
    single_split_records = assembled.filter(F.isnull("origin")).select(
        "file", "is_header", F.col("raw").cast("string")
    )
    raw = F.col("raw")
    trimmed = F.when(raw.endswith("\r"), F.left(raw, F.length(raw) - 1)).otherwise(raw)
    return single_split_records.unionByName(
        cross_split_records.drop("origin")
    ).withColumn("raw", trimmed)


def _with_origins(lines: DataFrame) -> DataFrame:
    """Add the ``origin`` of each line's split, keeping the lines of a split contiguous and in order."""
    summaries = (
        lines.withColumn("bytes", F.length("line"))
        .drop("line")
        .mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA)
    )
    origins = stage(
        summaries.groupBy("file").applyInArrow(_find_record_origins, _ORIGINS_SCHEMA),
        "origins",
    )
    join_keys = ["file", "start"]
    split_count, unclosed_split = origins.agg(
        F.count("*"), F.min(F.when(F.isnull("start"), F.struct("file", "origin")))
    ).first()
    if unclosed_split:
        raise UnclosedQuoteError(unclosed_split)
    if split_count <= MAX_BROADCAST_SPLITS:
        return lines.join(F.broadcast(origins), join_keys, "left")
    return (
        lines.repartition(*join_keys)
        .join(origins, join_keys, "left")
        .sortWithinPartitions("number")
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.RecordBatch]]]:
    """Group a task's batches of lines by input split."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = np.stack(
            [
                batch["file"].dictionary_encode().indices.to_numpy(),
                batch["start"].to_numpy(),
            ]
        )
        start_indices = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        return (
            batch[start:end] for start, end in pairwise([*start_indices, len(batch)])
        )

    chunks = (chunk for batch in batches for chunk in slice_by_split(batch))
    return groupby(
        chunks, lambda chunk: (chunk["file"][0].as_py(), chunk["start"][0].as_py())
    )


def _get_flag_array(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].to_numpy(zero_copy_only=False)


def _compute_quote_states(batch: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether a quoted field is open before the first line and after each line.

    Each line either resets the state regardless of its previous value, toggles it, or leaves it unchanged.
    """
    opens, stays_open = (
        np.append(starts_in_quotes, _get_flag_array(batch, column))
        for column in ("opens", "stays_open")
    )
    last_reset_indices = np.maximum.accumulate(
        np.arange(len(opens)) * (opens == stays_open)
    )
    toggle_counts = np.cumsum(opens & ~stays_open)
    return opens[last_reset_indices] ^ (
        (toggle_counts - toggle_counts[last_reset_indices]) % 2 == 1
    )


def _summarize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, start), lines in _group_by_split(batches):
        summary = {
            "file": file,
            "start": start,
            "opens": False,
            "stays_open": True,
            "ends_record": False,
            "bytes": 0,
        }
        for batch in lines:
            states_if_open = _compute_quote_states(batch, summary["stays_open"])
            summary["opens"], summary["stays_open"] = bool(
                _compute_quote_states(batch, summary["opens"])[-1]
            ), bool(states_if_open[-1])
            summary["ends_record"] |= not states_if_open.all()
            summary["bytes"] += pc.sum(batch["bytes"]).as_py()
        yield pa.RecordBatch.from_pylist([summary])


def _find_record_origins(summaries: pa.Table) -> pa.Table:
    """For one file, map each split that starts mid-record to the offset of the split where that record begins.

    An unterminated record is reported as a row with a null ``start``.
    """
    origins, origin, spanned_bytes = {}, None, 0
    for split in summaries.drop("file").sort_by("start").to_pylist():
        if origin is None:
            origin = split["start"] if split["opens"] else None
            continue
        origins[split["start"]] = origin
        if split["ends_record"]:
            origin = split["start"] if split["stays_open"] else None
            spanned_bytes = 0
        elif (spanned_bytes := spanned_bytes + split["bytes"]) > MAX_RECORD_BYTES:
            break
    if origin is not None:
        origins[None] = origin
    start_offsets, origin_offsets = (
        pa.array(list(offsets), pa.int64()) for offsets in (origins, origins.values())
    )
    return pa.table(
        {
            "file": pa.repeat(summaries["file"][0], len(origins)),
            "start": start_offsets,
            "origin": origin_offsets,
        }
    )


def _assemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield complete records, plus fragments tagged with their ``origin`` for records that cross a split boundary."""
    for split, lines in _group_by_split(batches):
        first_batch, is_first = next(lines), True
        origin = first_batch["origin"][0].as_py()
        for records, is_incomplete in _iter_split_records(
            split, chain([first_batch], lines), origin is not None
        ):
            local_origin = split[1] if is_incomplete else None
            first_record_origin = (
                origin if is_first and origin is not None else local_origin
            )
            yield pa.record_batch(
                {
                    "file": pa.repeat(split[0], len(records)),
                    "start": pa.repeat(split[1], len(records)),
                    "origin": pa.array(
                        [first_record_origin] + [None] * (len(records) - 1), pa.int64()
                    ),
                    "is_header": (np.arange(len(records)) == 0)
                    & (is_first and split[1] == 0),
                    "raw": records,
                }
            )
            is_first = False


def _iter_split_records(
    split: Split, lines: Iterable[pa.RecordBatch], in_quotes: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield batches of the records that end in this split, then any trailing fragment, flagged as incomplete."""
    pending: list[bytes] = []
    for batch in lines:
        quote_states = _compute_quote_states(batch, in_quotes)
        if (quote_states[:-1] & _get_flag_array(batch, "closes_badly")).any() or sum(
            map(len, pending)
        ) > MAX_RECORD_BYTES:
            raise UnclosedQuoteError(split)
        in_quotes = bool(quote_states[-1])
        buffered_lines = pa.concat_arrays(
            [pa.array(pending, pa.binary()), batch["line"]]
        )
        record_offsets = np.unique(
            [
                0,
                *(np.flatnonzero(~quote_states[1:]) + 1 + len(pending)),
                len(buffered_lines),
            ]
        )
        records = pc.binary_join(
            pa.ListArray.from_arrays(record_offsets.astype(np.int32), buffered_lines),
            b"\n",
        )
        pending = records[len(records) - in_quotes :].to_pylist()
        if len(records) > in_quotes:
            yield records[: len(records) - in_quotes], False
    if pending:
        yield pa.array(pending, pa.binary()), True
