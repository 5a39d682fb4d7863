"""Recursively decode the encoded layers of a text and map decoded spans back to the original text."""

import binascii
import bz2
import html
import lzma
import re
import struct
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from urllib.parse import unquote_to_bytes

import numpy as np
import zstandard
from xxhash import xxh3_128_intdigest

Span = tuple[int, int]

_PERCENT_ESCAPE = re.compile(rb"%[0-9A-Fa-f]{2}")
# Forms and query strings encode a space as "+". A plus that is not adjacent to an escape is probably literal.
_FORM_ESCAPE = re.compile(rb"(?:(?<!\+)\+++)?%[0-9A-Fa-f]{2}|(?<=%[0-9A-Fa-f]{2})\++")
_UNICODE_ESCAPE = re.compile(
    rb"""\\(?:u[0-9A-Fa-f]{4} | U00[0-9A-Fa-f]{6} | u\{[0-9A-Fa-f]{1,6}\} | x[0-9A-Fa-f]{2} | ["'/\\nrt])
    | %u[0-9A-Fa-f]{4}
    | &(?:\#[0-9]{1,7} | \#[xX][0-9A-Fa-f]{1,6} | [A-Za-z]{2,8});
    | \xc2[\xa0\xad] | \xef\xbb\xbf                      # no-break space, soft hyphen and byte order mark
    | \xe2\x80[\x80-\x8f\xaa-\xaf] | \xe2\x81[\x9f-\xa9]  # other spaces, invisible characters and direction marks
    | \xef[\xbc\xbd][\x80-\xbf]                          # full-width forms
    | \xf0\x9d[\x90-\x9f][\x80-\xbf]                     # mathematical letters and digits
    """,
    re.VERBOSE,
)
_CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t"}
_UTF16_RUN = re.compile(rb"(?:[\t\n\r -~]\0){8,}[ -~]?")

# At least 12 decoded bytes, standard or URL-safe. After a full line, a run continues on the next, ignoring indentation.
_BASE64_RUN = re.compile(
    rb"(?<![\w+/-])[\w+/-]{16,}+(?:(?<=[\w+/-]{60})\r?\n[ \t]*+[\w+/-]++)*+={0,2}"
)
_BASE64_LINE = re.compile(rb"\S+")
_FROM_URL_SAFE = bytes.maketrans(b"-_", b"+/")

# Magic bytes at the start of compressed streams. The ZIP signature matches each deflated entry in an archive.
_COMPRESSION_SIGNATURES = {
    "gzip": rb"\x1f\x8b\x08",
    "zlib": rb"\x78[\x01\x5e\x9c\xda]",
    "bzip2": rb"BZh[1-9]1AY&SY",
    "xz": rb"\xfd7zXZ\0",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "zip": rb"PK\x03\x04[\0-\xff]{4}\x08\0",
}
_ANY_SIGNATURE = re.compile(b"|".join(_COMPRESSION_SIGNATURES.values()))
_MAX_WINDOW_BYTES = 1 << 27
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
    "zlib": lambda: zlib.decompressobj(zlib.MAX_WBITS),
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=_MAX_WINDOW_BYTES),
    "zip": lambda: zlib.decompressobj(-zlib.MAX_WBITS),
}

# A ZIP local file header ends with the lengths of the file name and extra field, which precede the data.
_ZIP_HEADER = "<26x2H"

# A decompressor copies all input past the end of its stream, so feed it small chunks.
_INPUT_CHUNK_BYTES = 4096

# Safe split points: no escape, base64 or UTF-16 run crosses the end of a match, however the nearby text is decoded.
_BOUNDARY = re.compile(
    rb"""\s[A-Za-z0-9]{1,15}\.?\s+(?=[A-Za-z0-9])                   # a short word before another
    | [!$()*,<>?@\[\]|~](?=[A-Za-z0-9\s"'])                         # punctuation that no encoding uses
    | [\xc3-\xdf][\x80-\xbf] | [\xe0\xe1\xe3-\xee][\x80-\xbf]{2}    # a character that stands for no other
    """,
    re.VERBOSE,
)
_LAST_BOUNDARY = re.compile(rb".*(?:%b)" % _BOUNDARY.pattern, re.VERBOSE | re.DOTALL)

# Minimum context decoded on each side of an escape, so that nearby escapes end up in the same layer.
_MARGIN_BYTES = 256

# Layers up to this size are not split further, so that different decoding orders converge on the same bytes.
_MAX_UNSPLIT_BYTES = 2048

# Fixed budget cost per layer, so that many tiny layers cannot cause unbounded work.
_LAYER_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Layer:
    """Bytes decoded from part of `parent`. `to_parent` maps a decoded span to its source span in the parent.

    `data` is None for a layer that was too large to decode.
    """

    data: bytes | None
    encoding: str = ""
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None

    def trace(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Return the corresponding span in the original text and the chain of encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.to_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return (start, end), encodings[::-1]


def decode_layers(
    text: bytes, budget_bytes: int, by_segment: bool = False
) -> Iterator[tuple[Layer, Span]]:
    """Yield the text and every decodable layer in breadth-first order, each with its span in the text.

    Decoding continues until no new layers are found. Layers are deduplicated by content and source span,
    which breaks cycles and merges different decoding orders. A layer that would push the total decoded
    size over `budget_bytes` is yielded without its data.

    With `by_segment`, only the text around escapes is decoded and counted against the budget, so decoding
    depth does not depend on the length of the rest. Use this to search for patterns that do not span words.
    """
    full_span = (0, len(text))
    queue = deque([(Layer(text), full_span)])
    seen = {(xxh3_128_intdigest(text), full_span)}
    while queue:
        layer, source_span = queue.popleft()
        yield layer, source_span
        for child in _decode_child_layers(layer, budget_bytes, by_segment):
            span = child.trace(0, len(child.data))[0]
            if (key := (xxh3_128_intdigest(child.data), span)) in seen:
                continue
            seen.add(key)
            if len(child.data) > budget_bytes:
                yield replace(child, data=None), span
            else:
                queue.append((child, span))
            budget_bytes = max(
                0, budget_bytes - len(child.data) - _LAYER_OVERHEAD_BYTES
            )


def _decode_child_layers(
    layer: Layer, budget_bytes: int, by_segment: bool
) -> Iterator[Layer]:
    unescape_layer = partial(
        _decode_escape_clusters if by_segment else _decode_escapes, layer
    )
    yield from unescape_layer(
        "url", _PERCENT_ESCAPE, lambda escape: binascii.unhexlify(escape[1:])
    )
    if b"%" in layer.data and b"+" in layer.data:
        yield from unescape_layer(
            "form",
            _FORM_ESCAPE,
            lambda escape: unquote_to_bytes(escape.replace(b"+", b" ")),
        )
    yield from unescape_layer("unicode", _UNICODE_ESCAPE, _unescape)
    yield from _decode_utf16(layer)
    yield from _decode_base64(layer)
    yield from _decompress_streams(layer, budget_bytes)
    if layer.encoding == "base64":
        yield from _decompress_raw_deflate(layer, budget_bytes)


def _unescape(escape: bytes) -> bytes:
    if not escape.isascii():
        character = escape.decode()
        return (
            b""
            if unicodedata.category(character) == "Cf"
            else unicodedata.normalize("NFKC", character).encode()
        )
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    if len(escape) == 2:
        return _CONTROL_ESCAPES.get(escape[1:], escape[1:])
    code = int(escape[2:].strip(b"{}"), 16)
    return (
        bytes([code])
        if escape.startswith(rb"\x")
        else chr(min(code, 0x10FFFF)).encode(errors="replace")
    )


def _decode_escape_clusters(
    layer: Layer, encoding: str, escapes: re.Pattern, decode: Callable[[bytes], bytes]
) -> Iterator[Layer]:
    """Apply `_decode_escapes` to each cluster of escapes.

    A compressed stream can contain arbitrary bytes, so it is not split at a segment boundary.
    """
    for start, end in _stretches(layer.data, escapes):
        for child in _decode_escapes(layer, encoding, escapes, decode, (start, end)):
            if end < len(layer.data) and _ends_within_stream(child):
                yield from _decode_escapes(
                    layer, encoding, escapes, decode, (start, len(layer.data))
                )
                return
            yield child


def _stretches(data: bytes, escapes: re.Pattern) -> Iterator[Span]:
    """Yield ordered, non-overlapping segments that cover all escapes and are split at safe boundaries."""
    if len(data) <= _MAX_UNSPLIT_BYTES:
        yield 0, len(data)
        return
    start = end = 0
    for match in escapes.finditer(data):
        if match.end() + _MARGIN_BYTES <= end:
            continue
        if prev_boundary := _LAST_BOUNDARY.match(
            data, end, max(end, match.start() - _MARGIN_BYTES)
        ):
            if end:
                yield start, end
            start = prev_boundary.end()
        next_boundary = _BOUNDARY.search(data, match.end() + _MARGIN_BYTES)
        end = next_boundary.end() if next_boundary else len(data)
        if not next_boundary:
            break
    if end:
        yield start, end


def _ends_within_stream(layer: Layer) -> bool:
    size = len(layer.data)
    return any(
        stream.to_parent(0, 1)[1] == size for stream in _decompress_streams(layer, size)
    )


def _decode_escapes(
    layer: Layer,
    encoding: str,
    escapes: re.Pattern,
    decode: Callable[[bytes], bytes],
    span: Span | None = None,
) -> Iterator[Layer]:
    """Yield the layer, or `span` of it, with its escapes decoded, so that partially escaped secrets can be matched."""
    span_start, span_end = span or (0, len(layer.data))
    decoded, cursor = bytearray(), span_start
    # Each escape's span in the decoded output and in the source, preceded by an empty sentinel span.
    starts = [0]
    ends = [0]
    source_starts = [span_start]
    source_ends = [span_start]
    for match in escapes.finditer(layer.data, span_start, span_end):
        decoded += layer.data[cursor : match.start()]
        starts.append(len(decoded))
        decoded += decode(match[0])
        ends.append(len(decoded))
        source_starts.append(match.start())
        source_ends.append(cursor := match.end())

    def to_source_span(offset: int) -> Span:
        escape_idx = bisect_right(starts, offset) - 1
        if offset < ends[escape_idx]:
            return source_starts[escape_idx], source_ends[escape_idx]
        source_offset = source_ends[escape_idx] + offset - ends[escape_idx]
        return source_offset, source_offset + 1

    if cursor > span_start and (data := bytes(decoded) + layer.data[cursor:span_end]):
        yield Layer(
            data,
            encoding,
            layer,
            lambda start, end: (to_source_span(start)[0], to_source_span(end - 1)[1]),
        )


def _decode_utf16(layer: Layer) -> Iterator[Layer]:
    def to_source_span(run_start: int, start: int, end: int) -> Span:
        return run_start + 2 * start, run_start + 2 * end - 1

    if b"\0" in layer.data:
        for run in _UTF16_RUN.finditer(layer.data):
            yield Layer(
                run[0][::2], "utf16", layer, partial(to_source_span, run.start())
            )


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, since the match may start with unrelated text."""

    def to_source_span(
        to_offset: Callable[[int], int],
        skip: int,
        size: int,
        run_end: int,
        start: int,
        end: int,
    ) -> Span:
        return to_offset(skip + 4 * start // 3), (
            run_end if end == size else to_offset(skip + (4 * end - 1) // 3) + 1
        )

    for run in _BASE64_RUN.finditer(layer.data):
        # Skip long plain-text words: the base64 of any real content contains uppercase letters or digits.
        if run[0][1:].isalpha() and run[0][1:].islower():
            continue
        encoded, to_offset = run[0].translate(
            _FROM_URL_SAFE, b" \t\r\n="
        ), _build_base64_offset_map(run)
        for skip in range(4):
            has_extra_char = (len(encoded) - skip) % 4 == 1
            data = binascii.a2b_base64(
                encoded[skip : len(encoded) - has_extra_char] + b"=="
            )
            yield Layer(
                data,
                "base64",
                layer,
                partial(to_source_span, to_offset, skip, len(data), run.end()),
            )


def _build_base64_offset_map(run: re.Match) -> Callable[[int], int]:
    """Return a function mapping a character index in a base64 run, excluding whitespace, to its offset in the layer."""
    line_spans = [
        line.span() for line in _BASE64_LINE.finditer(run.string, *run.span())
    ]
    chars_before_line = list(
        accumulate((end - start for start, end in line_spans[:-1]), initial=0)
    )

    def to_offset(char_idx: int) -> int:
        line_idx = bisect_right(chars_before_line, char_idx) - 1
        return line_spans[line_idx][0] + char_idx - chars_before_line[line_idx]

    return to_offset


def _decompress_streams(layer: Layer, budget_bytes: int) -> Iterator[Layer]:
    """Decompress the streams in the layer, reading only as much as needed to exceed `budget_bytes` in total.

    Every decompressed span maps back to its entire compressed stream.
    """
    for signature in _ANY_SIGNATURE.finditer(layer.data):
        encoding = next(
            name
            for name, pattern in _COMPRESSION_SIGNATURES.items()
            if re.match(pattern, signature[0])
        )
        try:
            data, unused_bytes = _decompress(
                encoding, memoryview(layer.data)[signature.start() :], budget_bytes + 1
            )
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, struct.error, OSError):
            continue
        if data:
            budget_bytes = max(0, budget_bytes - len(data))
            span = signature.start(), len(layer.data) - unused_bytes
            yield Layer(data, encoding, layer, lambda start, end, span=span: span)


def _decompress_raw_deflate(layer: Layer, budget_bytes: int) -> Iterator[Layer]:
    """Decompress headerless DEFLATE, as used in SSO links and cookies.

    It has no magic bytes, so it is detected by reaching a valid end of stream.
    """
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    try:
        data = decompressor.decompress(layer.data, budget_bytes + 1)
    except zlib.error:
        return
    if data and (decompressor.eof or len(data) > budget_bytes):
        span = 0, len(layer.data) - len(decompressor.unused_data)
        yield Layer(data, "deflate", layer, lambda start, end: span)


def _decompress(encoding: str, stream: memoryview, max_bytes: int) -> tuple[bytes, int]:
    """Decompress up to `max_bytes` of a possibly truncated stream. Return the data and known trailing byte count."""
    if encoding == "zstd":
        return (
            zstandard.ZstdDecompressor(max_window_size=_MAX_WINDOW_BYTES)
            .stream_reader(stream)
            .read(max_bytes),
            0,
        )
    if encoding == "zip":
        stream = stream[
            struct.calcsize(_ZIP_HEADER)
            + sum(struct.unpack_from(_ZIP_HEADER, stream)) :
        ]
    decompressor = _DECOMPRESSORS[encoding]()
    data = bytearray()
    while stream and len(data) < max_bytes and not decompressor.eof:
        data += decompressor.decompress(
            stream[:_INPUT_CHUNK_BYTES], max_bytes - len(data)
        )
        stream = stream[_INPUT_CHUNK_BYTES:]
    return bytes(data), (
        len(decompressor.unused_data) + len(stream) if decompressor.eof else 0
    )
