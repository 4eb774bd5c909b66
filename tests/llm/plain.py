"""Sequential Python reference implementations used to verify the distributed operators."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby, pairwise, takewhile

import xxhash

from tests.llm.corpus import words_of

WHITESPACE = " \t\n\v\f\r"


def spark_hash(*values: str | int | bytes | None) -> int:
    """Replicate Spark's ``xxhash64``: each hash seeds the next, integers hash as longs, and nulls are skipped."""
    seed = 42
    for value in values:
        if value is not None:
            content = (
                value.to_bytes(8, "little", signed=True)
                if isinstance(value, int)
                else value
            )
            seed = xxhash.xxh64_intdigest(
                content.encode() if isinstance(content, str) else content, seed
            )
    return seed - (seed >> 63 << 64)


def int32_to_bytes(value: int) -> bytes:
    return value.to_bytes(4, "little", signed=True)


def hash_to_uniform(*values) -> float:
    return ((spark_hash(*values) % 2**64 >> 12) + 0.5) / 2**52


def systematic_sample_counts(
    rows: list[tuple], targets: dict, seed: int
) -> dict[int, int]:
    """Return the number of copies of each document, using systematic sampling within each source."""
    docs_by_source, copies = defaultdict(list), {}
    for doc_id, text, source in rows:
        docs_by_source[source].append(
            (
                len(words_of(text)),
                hash_to_uniform(int32_to_bytes(seed), doc_id, text),
                doc_id,
            )
        )
    for source, docs in docs_by_source.items():
        total_words = sum(size for size, _, _ in docs)
        rate = Fraction(targets[source]) / total_words if total_words else 0
        cumulative = 0
        sample_point = 1 - Fraction(hash_to_uniform(int32_to_bytes(seed), source))
        for _, _, doc_id in sorted(docs):
            cumulative, copies[doc_id] = cumulative + rate, 0
            while sample_point <= cumulative:
                sample_point, copies[doc_id] = sample_point + 1, copies[doc_id] + 1
    return copies


def weighted_rendezvous_shard(key: int | None, weights: list[float]) -> int:
    key_hash = spark_hash(None if key is None else str(key))
    scores = [
        -weight / math.log(hash_to_uniform(key_hash, int32_to_bytes(shard)))
        for shard, weight in enumerate(weights)
    ]
    return scores.index(max(scores))


def chunk_ranges(lines: list[str], window: int = 2) -> list[range]:
    hashes = [spark_hash(line) for line in lines]
    rolling_hashes = [
        spark_hash(*reversed(hashes[max(end - window, 0) : end]))
        for end in range(1, len(lines) + 1)
    ]
    boundaries = [
        pos + 1
        for pos, (left, current, right) in enumerate(
            zip(rolling_hashes, rolling_hashes[1:], rolling_hashes[2:-1]), start=1
        )
        if left > current < right or (left == current == right and pos % 2)
    ]
    return [range(start, end) for start, end in pairwise([0, *boundaries, len(lines)])]


def remove_duplicate_chunks(
    texts, window: int = 2, keep_first: bool = True
) -> list[str]:
    """Remove duplicate chunks by comparing occurrences pairwise and extending each match over equal adjacent lines."""
    docs = [text.split("\n") for text in texts]
    max_neighbours = 1 + math.ceil(window / 2)
    ranges = [chunk_ranges(lines, window) for lines in docs]
    occurrences_by_chunk = defaultdict(list)
    for doc_id, lines in enumerate(docs):
        for chunk_idx, chunk in enumerate(ranges[doc_id]):
            if sum(bool(words_of(lines[pos])) for pos in chunk) > 1:
                occurrences_by_chunk[tuple(lines[pos] for pos in chunk)].append(
                    (doc_id, chunk_idx)
                )
    duplicates = {
        occurrence
        for occurrences in occurrences_by_chunk.values()
        for occurrence in occurrences[1:]
    }

    def get_adjacent_lines(doc_id, chunk_idx, direction):
        neighbours = range(
            chunk_idx + direction,
            chunk_idx + direction * (max_neighbours + 1),
            direction,
        )
        non_duplicates = takewhile(
            lambda i: 0 <= i < len(ranges[doc_id]) and (doc_id, i) not in duplicates,
            neighbours,
        )
        return [
            (pos, docs[doc_id][pos])
            for i in non_duplicates
            for pos in ranges[doc_id][i][::direction]
        ]

    removed_lines = set()
    for occurrences in occurrences_by_chunk.values():
        for doc_id, chunk_idx in occurrences:
            for other in occurrences:
                if other < (doc_id, chunk_idx) or (
                    other > (doc_id, chunk_idx) and not keep_first
                ):
                    removed_lines.update(
                        (doc_id, pos) for pos in ranges[doc_id][chunk_idx]
                    )
                    for direction in (-1, 1):
                        for (pos, line), (_, other_line) in zip(
                            get_adjacent_lines(doc_id, chunk_idx, direction),
                            get_adjacent_lines(*other, direction),
                        ):
                            if line != other_line:
                                break
                            removed_lines.add((doc_id, pos))
    return [
        "\n".join(
            line for pos, line in enumerate(lines) if (doc_id, pos) not in removed_lines
        )
        for doc_id, lines in enumerate(docs)
    ]


def find_line_violation(line: str, rules) -> str | None:
    """Return the quality rule a line violates, if any, using string methods instead of the rules' regexes."""
    words = words_of(line)
    is_short = len(line) <= rules.max_notice_chars
    if not words:
        return None
    non_alnum_chars = "".join(char for char in set(line) if not char.isalnum())
    n_separators = sum(
        word in set("|»›>·•")
        for word in (words if line[0] in WHITESPACE else words[1:])
    )
    is_menu = n_separators > 0 and len(
        words
    ) - n_separators <= rules.max_menu_item_words * (n_separators + 1)
    if is_menu or (
        is_short and line.strip(non_alnum_chars).lower() in rules.navigation_lines
    ):
        return "navigation"
    years = (rest.lstrip(WHITESPACE)[:4] for rest in line.split("©")[1:])
    is_notice = any(len(year) == 4 and year.isdecimal() for year in years) or any(
        _contains_phrase(line.lower(), phrase) for phrase in rules.boilerplate_phrases
    )
    if is_notice and is_short and len(words) <= rules.max_notice_words:
        return "boilerplate"
    has_sentence_end = set(line) & set("。！？") or any(
        word.rstrip("\"'”’»)]").endswith(tuple(".!?…؟۔।")) for word in words
    )
    emphasis_run_lengths = [
        len(list(run))
        for is_emphasis, run in groupby(line, lambda char: char in "!?")
        if is_emphasis
    ]
    n_noise_chars = sum(map(line.count, "#*$%&|<>{}^~")) + sum(
        length for length in emphasis_run_lengths if length > 1
    )
    return (
        None
        if has_sentence_end
        and 100 * n_noise_chars <= rules.max_noise_percent * len(line)
        else "punctuation"
    )


def _contains_phrase(line: str, phrase: str) -> bool:
    return any(
        not (left[-1:].isalpha() or right[:1].isalpha())
        for left, right in pairwise(line.split(phrase))
    )


def evaluate_text_quality(text: str, rules) -> tuple[str, Counter, bool]:
    """Return the cleaned text, the number of lines removed per rule, and whether the document is kept."""
    line_results = [
        (line, find_line_violation(line, rules)) for line in text.split("\n")
    ]
    words = words_of(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    should_keep = (
        len(words) >= rules.min_words
        and 100 * len(repeated_positions) <= rules.max_repeat_percent * len(words)
        and 100 * sum(len(line) for line, violation in line_results if violation)
        <= rules.max_lost_percent * len(text)
    )
    return (
        "\n".join(line for line, violation in line_results if not violation),
        Counter(violation for _, violation in line_results),
        should_keep,
    )
