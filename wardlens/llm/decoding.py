"""Decode the nested encoding layers of a text, and map decoded spans back to the original text.

A decoder yields the layers encoded directly in its input bytes, each with a function that maps a decoded span
to its source span. Only decompression can make a layer larger than its source, so decompressed content is
streamed in overlapping chunks, and each chunk is fully processed before the next is decoded.
"""

import binascii
import bz2
import hashlib
import html
import lzma
import re
import struct
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import zstandard

COMPRESSED = "compressed"
PIECE_BYTES = 16 << 20

Span = tuple[int, int]
DecodedSegments = Iterator[tuple[bytes, Callable[[int, int], Span]]]

# URL, backslash and HTML escapes, followed by invisible, non-breaking and full-width characters in UTF-8.
_ESCAPE = re.compile(
    rb"%[0-9A-Fa-f]{2}|\\x[0-9A-Fa-f]{2}|%u[0-9A-Fa-f]{4}|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\[nrt/\"'\\]"
    rb"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|apos|colon|equals|gt|lt|quot);"
    rb"|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xc2[\xa0\xad]|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]"
)
_BACKSLASH_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t"}
_UTF16 = re.compile(rb"(?:[\t-~]\x00){8,}[\t-~]?")
# Matches the standard and URL-safe alphabets. A match continues across a line break after a full-length line.
_BASE64 = re.compile(rb"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}")
_STANDARD_ALPHABET = bytes.maketrans(b"-_", b"+/")
# Magic bytes of gzip, zlib, bzip2, xz and zstd streams, and the header of a deflated zip entry.
_COMPRESSED = re.compile(
    rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00|\x28\xb5\x2f\xfd|PK\x03\x04.{4}\x08\x00.{20}",
    re.DOTALL,
)
_COMPRESSED_STEP, _OUTPUT_STEP = 256, 1 << 20
# Kept small because four bytes of zstd can expand to a 128 KiB block.
_ZSTD_STEP = 8
# Number of trailing bytes in a chunk that may be undecodable because the boundary splits an escape or base64 group.
_RAGGED_BYTES = 64


@dataclass(frozen=True)
class Layer:
    """The provenance of ``size`` decoded bytes: their original ``encoding`` and the parent layer containing them."""

    size: int
    encoding: str = ""
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None

    def outwards(self, start: int, end: int) -> Iterator[tuple["Layer", Span]]:
        """Yield this layer and each ancestor up to the original text, with the span mapped to that layer's offsets."""
        layer = self
        while layer.parent is not None:
            yield layer, (start, end)
            layer, (start, end) = layer.parent, layer.to_parent(start, end)
        yield layer, (start, end)

    def trace(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Return the corresponding span in the original text and the chain of encodings, outermost first."""
        *decoded_layers, (_, span) = self.outwards(start, end)
        return span, [layer.encoding for layer, _ in reversed(decoded_layers)]

    def is_cut_off(self, piece_bytes: int) -> bool:
        """Return whether this is a nested compressed stream too long to fit in any chunk of the enclosing stream."""
        streams = [
            entry
            for entry in self.outwards(0, self.size)
            if entry[0].encoding == COMPRESSED
        ]
        if self.encoding != COMPRESSED or len(streams) < 2:
            return False
        chunk, (start, end) = streams[1]
        return (
            chunk.size == piece_bytes
            and start < piece_bytes // 2
            and end > piece_bytes - _RAGGED_BYTES
        )


def _decode_escape(escape: bytes) -> bytes:
    if not escape.isascii():
        return unicodedata.normalize("NFKC", escape.decode()).encode("ascii", "ignore")
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    if escape[1:2] in b"uU":
        return chr(min(int(escape[2:], 16), 0x10FFFF)).encode(errors="replace")
    if len(escape) == 2:
        return _BACKSLASH_ESCAPES.get(escape[1:], escape[1:])
    return binascii.a2b_hex(escape[-2:])


def _substitute_with_span_map(
    data: bytes,
    start: int,
    end: int,
    pattern: re.Pattern,
    replace: Callable[[bytes], bytes],
):
    """Return ``data[start:end]`` with all matches replaced, and a function mapping its spans back to ``data``."""
    result = bytearray()
    result_bounds = [0]
    data_bounds = [start]
    for match in pattern.finditer(data, start, end):
        for segment, bound in zip(
            (data[data_bounds[-1] : match.start()], replace(match[0])), match.span()
        ):
            result += segment
            result_bounds.append(len(result))
            data_bounds.append(bound)
    result += data[data_bounds[-1] : end]

    def get_source_span(offset: int) -> Span:
        segment_index = bisect_right(result_bounds, offset) - 1
        if segment_index % 2:
            return data_bounds[segment_index], data_bounds[segment_index + 1]
        source_offset = (
            data_bounds[segment_index] + offset - result_bounds[segment_index]
        )
        return source_offset, source_offset + 1

    return bytes(result), lambda span_start, span_end: (
        get_source_span(span_start)[0],
        get_source_span(span_end - 1)[1],
    )


def _decode_escapes(data: bytes, piece_bytes: int) -> DecodedSegments:
    """Decode each line that contains an escape in full, so that a value stays with the key preceding it."""
    end = 0
    while match := _ESCAPE.search(data, end):
        start = data.rfind(b"\n", 0, match.start()) + 1
        end = data.find(b"\n", match.end())
        end = len(data) if end < 0 else end
        yield _substitute_with_span_map(data, start, end, _ESCAPE, _decode_escape)


def _decode_utf16(data: bytes, piece_bytes: int) -> DecodedSegments:
    for match in _UTF16.finditer(data) if b"\x00" in data else ():
        yield match[0][::2], lambda start, end, offset=match.start(): (
            offset + 2 * start,
            offset + 2 * end - 1,
        )


def _decode_base64(data: bytes, piece_bytes: int) -> DecodedSegments:
    """Decode each base64 candidate at all four alignments, since unrelated characters may precede the payload."""
    for match in _BASE64.finditer(data):
        tail = match[0][1:]
        if tail.isalpha() and (tail.islower() or tail.isupper()):
            continue
        encoded, to_source = _substitute_with_span_map(
            data, *match.span(), re.compile(rb"[\r\n=]+"), lambda _: b""
        )
        encoded = encoded.translate(_STANDARD_ALPHABET)
        for offset in range(4):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]

            def to_parent(
                start: int,
                end: int,
                offset: int = offset,
                to_source: Callable = to_source,
            ) -> Span:
                return to_source(offset + 4 * start // 3, offset + (4 * end + 2) // 3)

            yield binascii.a2b_base64(aligned + b"=="), to_parent


def _create_decompressor(magic: re.Match):
    """Return a decompressor for the matched magic bytes, and the offset where its input starts."""
    if magic[0].startswith(b"PK"):
        name_length, extra_length = struct.unpack("<HH", magic[0][-4:])
        return (
            zlib.decompressobj(-zlib.MAX_WBITS),
            magic.end() + name_length + extra_length,
        )
    if magic[0].startswith(b"("):
        return zstandard.ZstdDecompressor().decompressobj(), magic.start()
    decompressor_cls = {b"B": bz2.BZ2Decompressor, b"\xfd": lzma.LZMADecompressor}.get(
        magic[0][:1]
    )
    return (
        decompressor_cls()
        if decompressor_cls
        else zlib.decompressobj(zlib.MAX_WBITS | 32)
    ), magic.start()


def _decompress_stream(
    data: bytes, magic: re.Match
) -> Iterator[tuple[bytes, int, bool]]:
    """Decompress a stream incrementally, yielding each output block, the input offset reached and an EOF flag."""
    (stream, end), is_zstd = _create_decompressor(magic), magic[0].startswith(b"(")
    try:
        while end < len(data) and not stream.eof:
            compressed = data[end : end + (_ZSTD_STEP if is_zstd else _COMPRESSED_STEP)]
            block, end = (
                stream.decompress(compressed)
                if is_zstd
                else stream.decompress(compressed, _OUTPUT_STEP)
            ), end + len(compressed)
            while len(block) == _OUTPUT_STEP and not (is_zstd or stream.eof):
                yield block, end, False
                block = stream.decompress(
                    getattr(stream, "unconsumed_tail", b""), _OUTPUT_STEP
                )
            yield block, end - len(stream.unused_data), stream.eof
    except (OSError, lzma.LZMAError, zlib.error, zstandard.ZstdError):
        return


def _decompress(data: bytes, piece_bytes: int) -> DecodedSegments:
    """Yield each stream's decompressed content in chunks with 50% overlap. A corrupt stream yields its readable prefix.

    Every decompressed span maps to the entire compressed stream, so a first pass is needed to find where it ends.
    """
    search_offset = 0
    while magic := _COMPRESSED.search(data, search_offset):
        _, end, is_complete = deque(
            chain([(b"", magic.end(), False)], _decompress_stream(data, magic)),
            maxlen=1,
        ).pop()
        buffer = bytearray()
        to_parent = lambda *_, span=(magic.start(), end): span
        for block, _, _ in _decompress_stream(data, magic):
            buffer += block
            while len(buffer) > piece_bytes:
                yield bytes(buffer[:piece_bytes]), to_parent
                del buffer[: piece_bytes // 2]
        yield bytes(buffer), to_parent
        search_offset = end if is_complete else magic.end()


DECODERS = (
    ("escapes", _decode_escapes),
    ("utf-16", _decode_utf16),
    ("base64", _decode_base64),
    (COMPRESSED, _decompress),
)


def decode_layers(
    text: bytes,
    piece_bytes: int = PIECE_BYTES,
    decoders: Sequence[tuple[str, Callable]] = DECODERS,
) -> Iterator[tuple[bytes, Layer]]:
    """Yield the text and every nested layer, with no size or depth limit, until decoding finds nothing new.

    Layers are deduplicated by content hash and source span, which prevents cycles.
    """
    seen = set()

    def add_if_unseen(data: bytes, layer: Layer) -> bool:
        previous_count = len(seen)
        seen.add((hashlib.sha256(data).digest(), layer.trace(0, len(data))[0]))
        return len(seen) > previous_count

    def iter_nested_layers(*outer) -> Iterator[tuple[bytes, Layer]]:
        """Yield nested layers breadth-first. The caller is responsible for descending into decompressed chunks."""
        worklist = deque([outer])
        while worklist:
            source, parent = worklist.popleft()
            for encoding, decode in decoders:
                for data, to_parent in decode(source, piece_bytes):
                    if data and add_if_unseen(
                        data, layer := Layer(len(data), encoding, parent, to_parent)
                    ):
                        yield data, layer
                        if encoding != COMPRESSED:
                            worklist.append((data, layer))

    root = text, Layer(len(text))
    add_if_unseen(*root)
    stack = [chain([root], iter_nested_layers(*root))]
    while stack:
        if (entry := next(stack[-1], None)) is None:
            stack.pop()
            continue
        yield entry
        if entry[1].encoding == COMPRESSED:
            stack.append(iter_nested_layers(*entry))
