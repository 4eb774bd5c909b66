"""Line deduplication with content-defined chunking, using only DataFrame functions.

A chunk ends where a rolling hash over the line hashes has a local minimum (Bjørner, Blass and
Gurevich, 2010). Boundaries depend only on nearby lines, so a block is chunked the same way wherever it
appears. Minima cannot be adjacent, so chunks have at least two lines, and three on average. A run of
identical lines has no minimum and is split after every second line.

Hashes identify candidate duplicate chunks, and only those are compared byte for byte. The first and last
lines of a repeated block share their chunks with the surrounding text, so each candidate is also extended
one line at a time. A *span* (``stretch``) is the line range ``[start, end)``: a chunk extended forward by
``grown`` lines, or backward if ``grown`` is negative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.expressions import WORD, let, index_range, with_computed_columns
from wardlens.llm.frames import PassthroughFrame, with_ordinal
from wardlens.llm.thrift import materialize


def line_chunks(text: Column, window: int = 2) -> Column:
    """Split a text into chunks, each an array of lines, using a rolling hash over ``window`` lines."""

    def build_chunks(lines: Column, boundaries: Column) -> Column:
        return F.transform(
            index_range(F.size(boundaries) - 1),
            lambda index: _get_chunk(lines, boundaries, index),
        )

    return let(
        _lines(text),
        lambda lines: let(
            _chunk_boundaries(lines, window),
            lambda boundaries: build_chunks(lines, boundaries),
        ),
    )


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, keep_first: bool = True
) -> DataFrame:
    """Remove chunks with at least two non-blank lines that occur more than once in the corpus.

    Adjacent lines are also removed, as far as they match the lines around another occurrence.
    Adds ``clean_text``, ``n_lines``, ``n_removed_lines`` and ``n_removed_chunks``. With ``keep_first``,
    one occurrence is retained: the earliest in the document with the lowest id, nulls last. Lines are removed
    only after a byte comparison, never on a hash match alone. Each group emits only the retained occurrence,
    so a chunk found in most documents is aggregated before the shuffle and is never joined back.

    A null text has no lines and stays null, and an empty or one-line text is unchanged. Texts are never
    truncated. Every row is treated as a document: rows sharing an id are ordered by the SHA-256 of their text,
    and ties between identical rows are broken arbitrarily. Other columns pass through unless an output column
    has the same name. Empty input produces empty output.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    rows = materialize(
        docs.sparkSession,
        lambda: _with_candidate_spans(with_ordinal(passthrough.rows), window),
        "line-stretches",
    )
    candidates = rows.filter(F.size("stretches") > 0)
    non_candidates = rows.filter(F.size("stretches") == 0)
    verified = candidates.join(
        _find_retained_spans(candidates, keep_first), "ordinal", "left"
    )
    removed_spans = _take_indices(
        F.col("stretches"),
        _exclude_indices(index_range(F.size("stretches")), F.col("staying")),
    )
    verified = with_computed_columns(
        verified,
        going=removed_spans,
        removed=F.array_distinct(F.flatten(F.transform("going", _owned_line_indices))),
    )

    def join_retained_lines(lines: Column) -> Column:
        return F.concat_ws(
            "\n",
            _take_indices(
                lines, _exclude_indices(index_range(F.size(lines)), F.col("removed"))
            ),
        )

    n_removed_chunks = F.size(F.filter("going", lambda stretch: stretch["grown"] == 0))
    cleaned = _with_results(
        passthrough,
        verified,
        let(_lines(F.col("text")), join_retained_lines),
        F.size("removed"),
        n_removed_chunks,
    )
    return cleaned.union(
        _with_results(passthrough, non_candidates, F.col("text"), F.lit(0), F.lit(0))
    )


def _with_results(
    passthrough: PassthroughFrame,
    rows: DataFrame,
    clean_text: Column,
    n_removed_lines: Column,
    n_removed_chunks: Column,
) -> DataFrame:
    output_columns = {
        "clean_text": clean_text,
        "n_lines": F.size(_lines(F.col("text"))).cast("long"),
        "n_removed_lines": n_removed_lines.cast("long"),
        "n_removed_chunks": n_removed_chunks.cast("long"),
    }
    return passthrough.restore(rows.withColumns(output_columns), *output_columns)


def _with_candidate_spans(rows: DataFrame, window: int) -> DataFrame:
    """Add ``stretches``, the candidate spans of each chunk whose hash occurs more than once."""
    hashed_chunks = (
        rows.select(
            "ordinal",
            F.posexplode(line_chunks(F.col("text"), window)).alias("place", "chunk"),
        )
        .filter(_is_multi_line(F.col("chunk")))
        .withColumn("hash", F.xxhash64("chunk"))
    )
    first_occurrences = (
        _first_occurrences(hashed_chunks, "hash")
        .groupBy("ordinal")
        .agg(
            F.collect_list("place").alias("firsts"),
            F.collect_list(F.when(F.col("occurrences") > 1, F.col("place"))).alias(
                "originals"
            ),
        )
    )
    # Preceding text affects the boundaries after a block's first ``window`` lines, and boundaries are never adjacent.
    radius = 1 + (window + 1) // 2

    def tag_chunks(indices: Column, is_copy: bool) -> Column:
        return F.transform(
            indices,
            lambda index: F.struct(
                index.alias("place"), F.lit(is_copy).alias("is_copy")
            ),
        )

    def spans_from_lines(lines: Column) -> Column:
        def spans_from_boundaries(boundaries: Column) -> Column:
            multi_line_indices = F.filter(
                index_range(F.size(boundaries) - 1),
                lambda index: _is_multi_line(_get_chunk(lines, boundaries, index)),
            )
            originals = _or_empty_array(F.col("originals"))
            copies = _exclude_indices(multi_line_indices, F.col("firsts"))
            repeated_chunks = F.sort_array(
                F.concat(tag_chunks(originals, False), tag_chunks(copies, True))
            )
            return let(
                repeated_chunks,
                lambda chunks: _build_candidate_spans(chunks, boundaries, radius),
            )

        return let(_chunk_boundaries(lines, window), spans_from_boundaries)

    # Use a single expression: intermediate line and chunk columns would be copied with the row at each step.
    spans = let(_lines(F.col("text")), spans_from_lines)
    return rows.join(first_occurrences, "ordinal", "left").select(
        *rows.columns, spans.alias("stretches")
    )


def _build_candidate_spans(
    repeated_chunks: Column, boundaries: Column, radius: int
) -> Column:
    """Build spans for each repeated chunk and its extensions over up to ``radius`` chunks on either side.

    Extensions stop before any chunk that is a copy of an earlier one.
    """

    def build_span(start: Column, end: Column, extension: Column) -> Column:
        bounds = (start + F.least(extension, F.lit(0))).alias("start"), (
            end + F.greatest(extension, F.lit(0))
        ).alias("end")
        return F.struct(*bounds, extension.alias("grown"))

    def extend_chunk(chunk: Column, rank: Column) -> Column:
        def find_nearby_copies(direction: int) -> list[Column]:
            neighbours = (
                F.get(repeated_chunks, rank + direction * step)
                for step in range(1, radius + 1)
            )
            return [
                F.when(neighbour["is_copy"], neighbour["place"])
                for neighbour in neighbours
            ]

        index = chunk["place"]
        start = boundaries[index]
        end = boundaries[index + 1]
        min_start = boundaries[
            F.greatest(F.lit(-1), index - radius - 1, *find_nearby_copies(-1)) + 1
        ]
        max_end = boundaries[
            F.least(F.size(boundaries) - 1, index + radius + 1, *find_nearby_copies(1))
        ]
        return F.transform(
            F.sequence(min_start - start, max_end - end),
            lambda extension: build_span(start, end, extension),
        )

    return F.flatten(F.transform(repeated_chunks, extend_chunk))


def _find_retained_spans(candidates: DataFrame, keep_first: bool) -> DataFrame:
    """Compare spans byte for byte and return the retained span indices (``staying``) for each ``ordinal``."""
    lines = F.col("lines")

    def build_dedup_key(stretch: Column) -> Column:
        span_lines = _take_indices(
            lines, F.sequence(stretch["start"], stretch["end"] - 1)
        )
        owned_text = F.concat_ws(
            "\n", _take_indices(lines, _owned_line_indices(stretch))
        )
        return F.struct(
            F.xxhash64(stretch["grown"], span_lines).alias("hash"),
            owned_text.alias("bytes"),
        )

    span_keys = with_computed_columns(candidates, lines=_lines(F.col("text"))).select(
        "ordinal",
        F.posexplode(F.transform("stretches", build_dedup_key)).alias(
            "place", "content"
        ),
    )
    first_occurrences = _first_occurrences(
        span_keys.select("ordinal", "place", "content.*"), "hash", "bytes"
    )
    retained = (
        first_occurrences
        if keep_first
        else first_occurrences.filter(F.col("occurrences") == 1)
    )
    return retained.groupBy("ordinal").agg(F.collect_list("place").alias("staying"))


def _first_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    """Return each key's first position (``ordinal``, ``place``) and its number of ``occurrences``."""
    first = F.min(F.struct("ordinal", "place")).alias("first")
    return (
        df.groupBy(*keys)
        .agg(first, F.count("*").alias("occurrences"))
        .select("first.*", "occurrences")
    )


def _owned_line_indices(stretch: Column) -> Column:
    """Return the line indices a span can remove: the whole chunk, or only the outermost line of an extension."""
    first = stretch["start"]
    last = stretch["end"] - 1
    extension = stretch["grown"]
    return (
        F.when(extension < 0, F.array(first))
        .when(extension > 0, F.array(last))
        .otherwise(F.sequence(first, last))
    )


def _chunk_boundaries(lines: Column, window: int) -> Column:
    """Return the start index of each chunk in the precomputed ``lines``, followed by the line count."""
    if window < 1:
        raise ValueError("The rolling hash needs a window of one line or more.")
    n_lines = F.size(lines)

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        return F.transform(
            line_hashes,
            lambda _, index: F.xxhash64(
                *(F.get(line_hashes, index - lag) for lag in range(window))
            ),
        )

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_chunk_end(index: Column) -> Column:
            previous, current, following = (
                F.get(rolling_hashes, index + offset) for offset in (-1, 0, 1)
            )
            is_run_boundary = (
                (previous == current) & (current == following) & (index % 2 == 1)
            )
            return index.between(1, n_lines - 3) & (
                (current < F.least(previous, following)) | is_run_boundary
            )

        return F.filter(
            index_range(n_lines + 1),
            lambda index: (index == 0) | (index == n_lines) | is_chunk_end(index - 1),
        )

    return let(
        let(F.transform(lines, lambda line: F.xxhash64(line)), compute_rolling_hashes),
        find_boundaries,
    )


def _get_chunk(lines: Column, boundaries: Column, index: Column) -> Column:
    return _take_indices(
        lines, F.sequence(boundaries[index], boundaries[index + 1] - 1)
    )


def _lines(text: Column) -> Column:
    return F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))


def _is_multi_line(chunk: Column) -> Column:
    return F.size(F.filter(chunk, lambda line: line.rlike(WORD))) > 1


def _take_indices(items: Column, indices: Column) -> Column:
    return F.transform(indices, lambda index: items[index])


def _or_empty_array(indices: Column) -> Column:
    return F.coalesce(indices, F.array().cast("array<int>"))


def _exclude_indices(indices: Column, excluded: Column) -> Column:
    return F.array_except(indices, _or_empty_array(excluded))
