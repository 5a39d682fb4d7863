"""Detect and redact credentials, including those inside nested encodings.

Every layer that `layers` can decode is scanned with the same rules as the original text, and matches are
mapped back to offsets in that text. Documents are processed independently, so there is no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parqline.llm.arrays import lengths_to_offsets
from parqline.llm.batches import as_bytes, with_computed_columns
from parqline.llm.layers import decode_layers

# Finding kind for an encoded span that exceeds the decoded size limit, such as a decompression bomb.
OPAQUE_KIND = "opaque"

# A document may always decode to this multiple of its size. Typical nested encodings stay well below it.
_MAX_EXPANSION_RATIO = 64


@dataclass(frozen=True)
class Rule:
    """A detection rule. The secret is the last capture group, which must end the pattern, or else the whole match."""

    kind: str
    pattern: re.Pattern[bytes]
    min_length: int = 1


RULES = (
    Rule(
        "assign",
        re.compile(
            rb"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I,
        ),
        min_length=6,
    ),
    Rule("access", re.compile(rb"AKIA[A-Z0-9]{16,}")),
    Rule("hex", re.compile(rb"[0-9a-f][0-9a-f]{23,}")),
)


class Finding(NamedTuple):
    """A match spanning `[start, end)`, with the secret value beginning at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int
    encodings: list[str]


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, max_decoded_bytes: int = 32 << 20
) -> DataFrame:
    """Scan each text in full and add a `secrets` column of findings, ordered by start, rule and end.

    Each finding has the fields of `Finding`, with offsets in code points. `encodings` lists the encoding
    layers, outermost first, and is empty for a plaintext secret. Each rule reports its leftmost
    non-overlapping matches in every layer. A null text has no findings.

    Decoded output is limited to 64 times the document size plus `max_decoded_bytes`. A span that would
    exceed the limit is never treated as clean: it is reported as an "opaque" finding.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        return [
            [
                _to_code_point_offsets(text, scan_text(text, rules, max_decoded_bytes))
                for text in as_bytes(texts)
            ]
        ]

    fields = "secrets array<struct<kind:string,start:bigint,end:bigint,value_start:bigint,encodings:array<string>>>"
    return with_computed_columns(docs, ["text"], fields, scan_batch)


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    rules: Sequence[Rule] = RULES,
    max_decoded_bytes: int = 32 << 20,
) -> DataFrame:
    """Replace each secret that `find_secrets` reports in `text` with `placeholder`, and add an `n_secrets` count.

    In an assignment, only the value is redacted. Overlapping secrets share one placeholder. Null texts
    and texts without secrets are unchanged.
    """

    def iter_redacted_chunks(text: bytes, findings: list[Finding]) -> Iterator[bytes]:
        offset = 0
        for start, end in sorted(
            (finding.value_start, finding.end) for finding in findings
        ):
            if start >= offset:
                yield text[offset:start] + placeholder.encode()
            offset = max(offset, end)
        yield text[offset:]

    def redact_batch(texts: pa.Array) -> list:
        originals = texts.cast(pa.binary()).to_pylist()
        batch_findings = [
            scan_text(text or b"", rules, max_decoded_bytes) for text in originals
        ]
        redacted = [
            b"".join(iter_redacted_chunks(text, findings)) if findings else text
            for text, findings in zip(originals, batch_findings)
        ]
        return [
            pa.array(redacted, pa.binary()).view(pa.string()),
            list(map(len, batch_findings)),
        ]

    return with_computed_columns(
        docs, ["text"], "text string, n_secrets bigint", redact_batch
    )


def scan_text(
    text: bytes, rules: Sequence[Rule], max_decoded_bytes: int
) -> list[Finding]:
    """Return one text's findings with byte offsets, deduplicated across layers by keeping the outermost."""
    findings: dict[tuple[int, int, int], Finding] = {}
    # A custom rule may match across any number of words, so it needs layers that cover the whole text.
    builtin_rules_only = all(rule in RULES for rule in rules)
    for layer, (span_start, span_end) in decode_layers(
        text, max_decoded_bytes + _MAX_EXPANSION_RATIO * len(text), builtin_rules_only
    ):
        if layer.data is None:
            findings.setdefault(
                (span_start, len(rules), span_end),
                Finding(
                    OPAQUE_KIND, span_start, span_end, span_start, layer.trace(0, 1)[1]
                ),
            )
            continue
        for rule_index, rule in enumerate(rules):
            for match in rule.pattern.finditer(layer.data):
                if len(match[rule.pattern.groups]) >= rule.min_length:
                    (start, end), encodings = layer.trace(*match.span())
                    (value_start, _), _ = layer.trace(*match.span(rule.pattern.groups))
                    findings.setdefault(
                        (start, rule_index, end),
                        Finding(rule.kind, start, end, value_start, encodings),
                    )
    return [findings[key] for key in sorted(findings)]


def _to_code_point_offsets(text: bytes, findings: list[Finding]) -> list[Finding]:
    if not findings or text.isascii():
        return findings
    code_point_offsets = lengths_to_offsets(
        np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    )
    return [
        Finding(kind, *code_point_offsets[byte_offsets].tolist(), encodings)
        for kind, *byte_offsets, encodings in findings
    ]
