"""Secret scans through layers of encoding. Every credential here is made up for the test."""

import base64
import bz2
import gzip
import io
import lzma
import random
import re
import time
import zipfile
import zlib
from itertools import product
from urllib.parse import quote_from_bytes, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from parqline.llm import layers
from parqline.llm.secret_scan import (
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
    scan_text,
)
from tests.llm.corpus import (
    corpus,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_by_key

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX_KEY = "0123456789abcdef" * 2


def zipped(*files):
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as writer:
        for index, content in enumerate(files):
            writer.writestr(
                zipfile.ZipInfo(f"{index}.txt"), content, zipfile.ZIP_DEFLATED
            )
    return archive.getvalue()


ENCODERS = {
    "url": lambda data: b"".join(b"%%%02X" % byte for byte in data),
    "unicode": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "base64": base64.b64encode,
    "base64/gzip": lambda data: base64.encodebytes(gzip.compress(data * 2)),
    "base64/zlib": lambda data: base64.urlsafe_b64encode(
        zlib.compress(data * 2)
    ).rstrip(b"="),
    "base64/deflate": lambda data: base64.b64encode(
        zlib.compress(data * 2, wbits=-zlib.MAX_WBITS)
    ),
    "base64/bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "base64/zstd": lambda data: base64.b64encode(
        zstandard.compress(prose(1, 80).encode() + b" " + data)
    ),
    "base64/zip": lambda data: base64.b64encode(
        zipped(prose(2, 3000), data * 2, "the end")
    ),
    "url/xz": lambda data: quote_from_bytes(lzma.compress(data * 3)).encode(),
    "base64/utf16": lambda data: base64.b64encode(data.decode().encode("utf-16-le")),
}


def scan(text, budget=1 << 20):
    return scan_text(text if isinstance(text, bytes) else text.encode(), RULES, budget)


def summarize_findings(text):
    return [
        (finding.kind, text[finding.start : finding.end], *finding.encodings)
        for finding in scan(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('my API_Key\' :  "abc.de" here', [("assign", "API_Key' :  \"abc.de")]),
        ("password=12345 passwd:123456", [("assign", "passwd:123456")]),
        ("token=token: abcdefg", []),
        ("ſecret=abcdefg to\u212aen=abcdefg token\t=abcdefg", []),
        (f"{ACCESS_KEY[:-1]} x{ACCESS_KEY}9x", [("access", ACCESS_KEY + "9")]),
        (f"{HEX_KEY[:23]} {HEX_KEY[:24]} {HEX_KEY.upper()}", [("hex", HEX_KEY[:24])]),
        (f"secret={HEX_KEY}", [("assign", f"secret={HEX_KEY}"), ("hex", HEX_KEY)]),
    ],
)
def test_detects_plaintext_secrets(text, expected):
    assert summarize_findings(text) == expected


@pytest.mark.parametrize("name", ENCODERS)
def test_decodes_each_encoding(name):
    (finding,) = scan(
        b"see " + ENCODERS[name](f"[{ACCESS_KEY}]".encode()) + b" for more"
    )
    assert (finding.kind, finding.encodings) == ("access", name.split("/"))


def test_decodes_nested_encodings_and_maps_spans_to_source():
    for names in product(["url", "unicode", "base64", "base64/bzip2"], repeat=3):
        blob = f"[{ACCESS_KEY}]".encode()
        for name in names:
            blob = ENCODERS[name](blob)
        spans = [
            (finding.start, finding.end)
            for finding in scan(b"see " + blob + b" for more")
            if finding.kind == "access"
        ]
        assert spans and all(
            4 <= start < end <= 4 + len(blob) for start, end in spans
        ), names


def test_spans_cover_only_the_encoded_secret():
    assert summarize_findings("a%20b?t%256Fken%3Dabcde%66&x") == [
        ("assign", "t%256Fken%3Dabcde%66", "url", "url")
    ]
    assert summarize_findings(r"{\"token\": \"abcdef\"}") == [
        ("assign", r"token\": \"abcdef", "unicode")
    ]
    assert summarize_findings("&#116;oken&equals;abcdef.") == [
        ("assign", "&#116;oken&equals;abcdef.", "unicode")
    ]
    prefix, secret, suffix = (
        base64.b64encode(part).decode()
        for part in (b"user: ", b"token=abcdef", b" rest")
    )
    assert summarize_findings(f"https://example.com/x/{prefix}{secret}{suffix}") == [
        ("assign", secret, "base64")
    ]


def test_plus_near_percent_escape_may_decode_as_space():
    encoded = quote_plus('api_key"  : "abcdef')
    assert summarize_findings(f"?body={encoded}&x") == [("assign", encoded, "form")]
    assert summarize_findings(f"?body={quote_plus(encoded)}&x") == [
        ("assign", quote_plus(encoded), "url", "form")
    ]
    assert summarize_findings("a%20b token=abcdef+gh") == [
        ("assign", "token=abcdef+gh")
    ]
    assert not scan("%" + "+" * 200_000)


def test_decodes_indented_base64_as_one_block():
    block = "\n    ".join(
        base64.encodebytes(b"." * 54 + b"token=abcdef" + b" " * 60).decode().split()
    )
    assert summarize_findings(f"data: |\n    {block}\n") == [
        ("assign", "dG9r\n    ZW49YWJjZGVm", "base64")
    ]


@pytest.mark.parametrize(
    "disguised",
    ["to\u200eke\u2066n\u2009=\u202fabcdef", "\U0001d42doken=abcde\U0001d7cf"],
)
def test_detects_secrets_with_invisible_characters_and_homoglyphs(disguised):
    (finding,) = scan(f"a {disguised} b")
    assert (finding.start, finding.end, finding.encodings) == (
        2,
        2 + len(disguised.encode()),
        ["unicode"],
    )


@pytest.mark.parametrize(
    "pack",
    [gzip.compress, bz2.compress, lzma.compress, zipped],
    ids=["gz", "bz2", "xz", "zip"],
)
def test_reads_full_compressed_stream_and_excludes_trailing_data(pack):
    stream = pack(f"{prose(3, 20_000)} token=abcdef".encode())
    (finding,) = [
        finding for finding in scan(stream + b" " * 10_000) if finding.encodings
    ]
    assert finding.start == 0 and len(stream) - 100 < finding.end <= len(stream)
    assert not any(scan(stream[:size]) for size in range(60))


@pytest.mark.parametrize("wrap", [base64.b64encode, base64.encodebytes])
def test_many_secrets_in_one_blob_take_linear_time(wrap):
    start_time = time.process_time()
    assert len(scan(wrap(b"token=abcdef, and more text\n" * 40_000))) == 40_000
    assert time.process_time() - start_time < 20


def test_decoding_depth_is_unlimited():
    findings = scan("token%" + "25" * 200 + "3Dabcdef")
    assert [finding.encodings for finding in findings if finding.kind == "assign"] == [
        ["url"] * 201
    ]


@pytest.mark.parametrize(
    "filler",
    ["some plain words. ", '{"a":1,"b":[2,3]},', "文字"],
    ids=["prose", "json", "cjk"],
)
def test_decoding_depth_is_independent_of_text_length(filler):
    padding, secret = (
        filler.encode() * 10_000,
        b"token%" + b"25" * 10 + b"3Dabcde&" + b"amp;" * 10 + b"#102;",
    )
    findings = scan(b" ".join([padding, secret, padding]))
    assert [finding[:3] for finding in findings] == [
        ("assign", len(padding) + 1, len(padding) + 1 + len(secret))
    ]
    assert not scan(b" ".join([padding, secret.replace(b"token", b"clean"), padding]))


def test_opaque_span_covers_only_the_segment_over_budget():
    padding = "some plain words. " * 1000
    nested_escapes = "&" + "amp;" * 200 + " \\x" + "5cx" * 200 + " %" + "25" * 200
    opaque_findings = [
        finding
        for finding in scan(f"{padding}{nested_escapes} {padding}")
        if finding.kind == "opaque"
    ]
    assert opaque_findings and all(
        finding.end - finding.start < len(nested_escapes) + 600
        for finding in opaque_findings
    )


def test_segmented_scan_matches_full_layer_scan(monkeypatch):
    payloads = [encode(f"[{ACCESS_KEY}]".encode()) for encode in ENCODERS.values()]
    payloads += [
        b"token" + b" " * 900 + b"%3D" + b" " * 900 + b"x" * 900,
        b"%41KIA" + b"Z" * 3000,
    ]
    compressor = zlib.compressobj(0)
    stream = compressor.compress(
        b"some plain words " * 200 + b"token="
    ) + compressor.flush(zlib.Z_FULL_FLUSH)
    payloads.append(
        quote_from_bytes(
            stream + compressor.compress(b"abcdef") + compressor.flush(), " "
        ).encode()
    )
    texts = [
        b" %b " % prose(4, 600).encode() + payload + b" %b" % prose(5, 600).encode()
        for payload in payloads
    ]
    findings = list(map(scan, texts))
    monkeypatch.setattr(layers, "_stretches", lambda data, escapes: [(0, len(data))])
    assert all(findings) and findings == list(map(scan, texts))


def test_custom_rule_can_match_across_many_words():
    text = b"%42EGIN " + b"some plain words " * 500 + b"END"
    (finding,) = scan_text(
        text, [Rule("block", re.compile(rb"BEGIN[a-z ]+END"))], 1 << 20
    )
    assert (finding.start, finding.end) == (0, len(text))


def test_layer_that_decompresses_to_itself_is_decoded_once(monkeypatch):
    monkeypatch.setattr(
        layers, "_decompress", lambda encoding, stream, limit: (bytes(stream), 0)
    )
    assert [
        layer.encoding
        for layer, _ in layers.decode_layers(b"> \x1f\x8b\x08 again", 1 << 20)
    ] == ["", "gzip"]


def test_reports_decompression_bomb_as_opaque():
    bomb = base64.b64encode(bz2.compress(bytes(20 << 20))).decode()
    assert summarize_findings(f"{bomb} token=abcdef") == [
        ("opaque", bomb, "base64", "bzip2"),
        ("assign", "token=abcdef"),
    ]


def test_no_false_positives_on_prose_or_encoded_noise():
    noise = base64.encodebytes(random.Random(1).randbytes(300_000)).decode()
    assert not scan(f"{prose(1, 5000)} 100%de &amp; {noise}")


FRAGMENTS = [
    "+",
    "%",
    "%25",
    "%c3",
    "\\",
    "\\u200b",
    "\\u{110000}",
    "&#0;",
    "&#1;",
    "\u200b",
    "ｔ",
]
FRAGMENTS += [
    "é",
    "token",
    "=",
    "abcdef",
    "\n",
    "\0",
    "dG9rZW49YWJjZGVm",
    "eJz",
    "H4sI",
    "KLUv/Q",
]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_spans_stay_within_text_bounds(text):
    assert all(
        0 <= finding.start <= finding.value_start < finding.end <= len(text.encode())
        for finding in scan(text)
    )


def test_scans_and_redacts_documents_using_code_point_offsets(spark):
    long_text = prose("long", 60_000)
    rows = [
        (1, f'é😀 token = "{HEX_KEY}" é'),
        (2, "pass\u200bword＝abcdef！"),
        (3, f"{long_text} {ACCESS_KEY}"),
    ]
    rows += make_edge_case_rows(10)[:-1]
    docs_df = with_conflicting_columns(corpus(spark, rows), "secrets", "n_secrets")

    findings_df = find_secrets(docs_df).selectExpr("doc_id", "inline(secrets)")
    assert collect_sorted_tuples(findings_df, "doc_id", "kind", "start", "end") == [
        (1, "assign", 3, 44),
        (1, "hex", 12, 44),
        (2, "assign", 0, 16),
        (3, "access", len(long_text) + 1, len(long_text) + 21),
    ]
    redacted_rows = [
        (1, 'é😀 token = "#" é'),
        (2, "pass\u200bword＝#！"),
        (3, f"{long_text} #"),
        *rows[3:],
    ]
    assert collect_sorted_tuples(
        redact_secrets(docs_df, "#"), "doc_id", "text"
    ) == sort_rows(redacted_rows)
    assert collect_by_key(
        redact_secrets(docs_df).filter("n_secrets > 1"), "doc_id", "a.b"
    ) == {1: "mine"}


def test_handles_empty_input(spark):
    assert (
        find_secrets(corpus(spark, [])).isEmpty()
        and redact_secrets(corpus(spark, [])).isEmpty()
    )
