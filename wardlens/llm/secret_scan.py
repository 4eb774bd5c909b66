"""Detect credentials in documents, including inside nested encodings. Requires no shuffle."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wardlens.llm.decoding import PIECE_BYTES, decode_layers
from wardlens.llm.frames import PassthroughFrame

UNOPENED = "unopened"
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)


@dataclass(frozen=True)
class SecretRule:
    """An ASCII regex rule. A match counts if capture group ``measured`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    measured: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        measured=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w+/=\s]+-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{4,}@"),
)


def find_secrets(
    text: bytes, rules: Sequence[SecretRule], piece_bytes: int = PIECE_BYTES
) -> list[tuple]:
    """Return ``(kind, start, end, encodings)`` for each secret in UTF-8 text, sorted by start and then by rule."""
    patterns = [re.compile(rule.pattern.encode()) for rule in rules]
    findings: dict[tuple[int, int, int], list[str]] = {}
    for data, layer in decode_layers(text, piece_bytes):
        matches = [
            (rule_index, match.span())
            for rule_index, (rule, pattern) in enumerate(zip(rules, patterns))
            for match in pattern.finditer(data)
            if len(match[rule.measured]) >= rule.min_length
        ]
        if layer.is_cut_off(piece_bytes):
            matches.append((len(rules), (0, len(data))))
        for rule_index, span in matches:
            (start, end), encodings = layer.trace(*span)
            findings[start, rule_index, end] = min(
                findings.get((start, rule_index, end), encodings), encodings, key=len
            )
    if not findings:
        return []
    kinds = [*(rule.kind for rule in rules), UNOPENED]
    is_char_start = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    cumulative_chars = np.cumsum(is_char_start, dtype=np.int32)
    return [
        (
            kinds[rule_index],
            int(cumulative_chars[start]) - 1,
            int(cumulative_chars[end - 1]),
            encodings,
        )
        for (start, rule_index, end), encodings in sorted(findings.items())
    ]


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``encodings`` of every rule match.

    Scans the text and each nested layer of URL, Unicode, base64 or compressed content. Spans are end-exclusive code
    point offsets into the original text. ``encodings`` lists the layers from outermost to innermost, and is
    empty for plaintext matches. Compressed content of any size is scanned in full, in chunks of ``piece_bytes``.
    A nested stream whose compressed size exceeds half a chunk may be truncated at the chunk boundary.
    It is then reported with kind ``UNOPENED``, so that unscanned content is never treated as clean.

    Null or empty text has no secrets, and long texts are never truncated. Rows are scanned independently,
    so null or duplicate ids and duplicate rows pass through. Empty input yields empty output.
    """
    findings_type = DataType.fromDDL(_FINDINGS_SCHEMA)
    arrow_findings_type = to_arrow_type(findings_type)

    @F.arrow_udf(findings_type)
    def scan_texts(texts: pa.Array) -> pa.Array:
        contents = (text.as_py() or b"" for text in texts)
        results = [find_secrets(text, rules, piece_bytes) for text in contents]
        return pa.array(results, arrow_findings_type)

    passthrough = PassthroughFrame(docs, "text")
    return passthrough.restore(
        passthrough.rows.withColumn(
            "secrets", scan_texts(F.col("text").cast("binary"))
        ),
        "secrets",
    )


def format_spans(secrets: Column) -> Column:
    """Format secrets as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        ),
        ",",
    )
