import base64
import gzip
import hashlib
import json
import uuid
import zlib
from datetime import datetime

import pytest

from skyledger.llm.derivatives import build_derivatives, derive
from skyledger.llm.warc import (
    HEADERS_TYPE,
    read_archives,
    build_response_records,
    write_archives,
)
from skyledger.llm.web_pages import parse_html, read_response
from tests.llm.texts import sort_rows, table

# All pages and corrupt records in this module are synthetic.
CAPTURE_SCHEMA = "url string, captured_at timestamp_ntz, http_head string, body binary"
RECORD_SCHEMA = f"headers {HEADERS_TYPE}, block binary"
TIME = datetime(2024, 3, 10, 2, 30)
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\n"
HTML_PAGE = (
    "<!DOCTYPE html><title>Caf&eacute;</title><meta name=author content='A > B'><style>p{}</style>"
    '<script src="s.js">x = "</p>"</script><!-- <p>no --><P>One <b>bo</b>ld\n word, 1 < 2<br>'
    '<a href="/x?a&amp;b">next</a><pre>  kept\n   so</pre>'
)
TEXT = "Café\nOne bold word, 1 < 2\nnext\n  kept\n   so"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(block, *header_lines):
    return (
        "\r\n".join(
            ("WARC/1.0", *header_lines, f"Content-Length: {len(block)}", "", "")
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_parse_html_extracts_visible_text_title_and_links():
    links = [("script", "s.js"), ("a", "/x?a&b")]
    assert parse_html(HTML_PAGE) == {
        "title": "Café",
        "metas": [("author", "A > B")],
        "links": links,
        "text": TEXT,
    }


@pytest.mark.parametrize("opening", ["<a ", '<a b="', "<!--", "<script>", "<a =", "&#"])
def test_unclosed_markup_is_parsed_in_one_pass(opening):
    assert parse_html("seen" + opening * 200_000 + "9" * 5000)["text"].startswith(
        "seen"
    )


def test_decodes_transfer_encoding_content_encoding_and_charset():
    body = gzip.compress("<meta charset=latin-1>déjà".encode("latin-1"))
    chunked = b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (body[:9], body[9:], b"")
    )
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding:\r\n gzip\r\n\r\n"
    assert read_response(head + chunked)["text"] == "déjà"
    assert read_response(head + b"not gzip")["problem"].startswith("unreadable body")
    assert (
        read_response(
            b"HTTP/1.0 200\nContent-Type: text/plain; charset=nonsense\n\n<b>\xff"
        )["text"]
        == "<b>�"
    )


def test_derivatives_reference_source_responses_and_preserve_headers_and_digests(
    spark, tmp_path
):
    image_head = "HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n"
    captures = [
        ("http://a.example/", TIME, HTTP_HEAD, HTML_PAGE.encode()),
        (
            "http://b.example/",
            TIME,
            image_head,
            bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n",
        ),
        ("http://c.example/", TIME, "HTTP/1.1 404 Not Found\r\n\r\n", b"gone"),
        ("http://long.example/", TIME, HTTP_HEAD, b"<p>word " * 200_000),
        (None, None, None, None),
    ]
    write_archives(
        build_response_records(table(spark, captures, CAPTURE_SCHEMA)),
        str(tmp_path / "crawl"),
    )
    build_derivatives(spark, str(tmp_path / "crawl"), str(tmp_path / "derived"))
    stored = read_archives(spark, str(tmp_path / "*")).collect()
    with_headers = [(dict(row.headers), row) for row in stored]
    by_url_and_type = {
        (headers.get("WARC-Target-URI"), headers["WARC-Type"]): (headers, row)
        for headers, row in with_headers
    }
    assert len(stored) == len(by_url_and_type) == 12 and {
        row.problem for row in stored
    } == {None}
    assert {url for url, warc_type in by_url_and_type if warc_type == "conversion"} == {
        "http://a.example/",
        "http://long.example/",
    }
    for (url, warc_type), (headers, row) in by_url_and_type.items():
        source_headers = by_url_and_type[url, "response"][0]
        assert headers["WARC-Block-Digest"] == sha1(row.block)
        assert uuid.UUID(headers["WARC-Record-ID"].strip("<>")).version == 5
        if warc_type != "response":
            assert (
                headers["WARC-Refers-To"]
                == source_headers["WARC-Record-ID"]
                != headers["WARC-Record-ID"]
            )
            assert (
                headers["WARC-Refers-To-Payload-Digest"]
                == source_headers["WARC-Payload-Digest"]
            )
    for url, _, head, body in captures[:4]:
        assert by_url_and_type[url, "response"][1].block == head.encode() + body

    response, metadata, conversion = (
        by_url_and_type[captures[0][0], warc_type]
        for warc_type in ("response", "metadata", "conversion")
    )
    parsed_metadata = json.loads(metadata[1].block)
    assert (
        conversion[1].block.decode() == TEXT
        and conversion[0]["WARC-Date"] == "2024-03-10T02:30:00Z"
    )
    assert metadata[0]["WARC-Concurrent-To"] == conversion[0]["WARC-Record-ID"]
    assert parsed_metadata["warc"]["headers"] == [
        field.asDict() for field in response[1].headers
    ]
    assert parsed_metadata["warc"]["digest_matches"] and parsed_metadata["http"][
        "payload_digest"
    ] == sha1(HTML_PAGE.encode())
    assert [field["value"] for field in parsed_metadata["http"]["headers"]] == [
        "text/html",
        "a",
        "b",
    ]


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    blocks = [b"", b"\0" * 2**24, b"after"]
    records = [([("X-Note", "two\r\nlines")], block) for block in blocks]
    write_archives(table(spark, records, RECORD_SCHEMA), str(tmp_path / "w"))
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("w/*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    expected = [
        record(block, "X-Note: two  lines").replace(b"1.0", b"1.1", 1)
        for block in blocks
    ]
    assert sorted(filter(None, members)) == sorted(expected)


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    valid_record = record(b"fine", "WARC-Type: resource")
    missing_length = b"WARC/1.0\r\nno: length\r\n\r\nx\n"
    (tmp_path / "a.warc").write_bytes(
        b"junk\nmore\n"
        + valid_record
        + missing_length
        + valid_record
        + valid_record[:-6]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
    )
    result = read_archives(spark, str(tmp_path)).orderBy("file", "position").collect()
    assert [row.problem or row.block for row in result] == [
        *("bytes outside any record", b"fine", "no valid length", b"fine", "cut off"),
        *(b"fine", "damaged compression"),
    ]
    with pytest.raises(Exception, match="b.warc.gz: damaged compression"):
        build_derivatives(spark, str(tmp_path / "b.warc.gz"), str(tmp_path / "derived"))


def test_derive_handles_malformed_records_and_empty_tables(spark, tmp_path):
    tampered = (
        [
            ("warc-type", "response"),
            ("WARC-Block-Digest", sha1(b"other")),
            ("X-Job", "7"),
        ],
        HTTP_HEAD.encode(),
    )
    records = [
        tampered,
        tampered,
        ([("WARC-Type", "response")], None),
        ([("WARC-Type", "request")], b""),
        (None, None),
    ]
    derived = sort_rows(
        (dict(row.headers), row.block)
        for row in derive(table(spark, records, RECORD_SCHEMA)).collect()
    )
    assert [(headers["X-Job"], block) for headers, block in derived[:2]] == [
        ("7", b"")
    ] * 2 and derived[0] == derived[1]
    parsed_metadata = [json.loads(block) for _, block in derived[2:]]
    assert sort_rows(
        (entry["warc"].get("digest_matches"), entry.get("problem"))
        for entry in parsed_metadata
    ) == [
        *[(False, None)] * 2,
        (None, "not an HTTP response"),
    ]
    write_archives(derive(table(spark, [], RECORD_SCHEMA)), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []
