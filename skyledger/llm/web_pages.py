"""Parse stored HTTP responses and extract their headers, page text, title and links."""

import codecs
import html
import re
import zlib
from contextlib import suppress

from skyledger.llm.warc import HEADERS_TYPE, parse_fields

RESPONSE_SCHEMA = (
    f"status_line string, status int, headers {HEADERS_TYPE}, head_length int, charset string, title string,"
    " metas array<struct<name: string, content: string>>, links array<struct<element: string, url: string>>,"
    " text string, problem string"
)
# A body that decompresses beyond this limit is reported in `problem` instead of exhausting a task's memory.
MAX_DECOMPRESSED_BYTES = 128_000_000

_HTML_TYPES = ("text/html", "application/xhtml+xml")
# Elements that start a new line of text, and the attribute that holds each linking element's URL.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd details div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr li main nav ol option p pre section summary table td th title tr ul".split()
)
_URL_ATTRIBUTE_BY_TAG = dict.fromkeys(
    ("a", "area", "base", "link"), "href"
) | dict.fromkeys(("iframe", "img", "script"), "src")

# Unclosed markup matches to the end of the input, so no part of a page is scanned twice.
_ATTRIBUTES = r"""((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)"""
_MARKUP = re.compile(
    rf"<(?:(script|style|template)(?![^\s/>]){_ATTRIBUTES}.*?(?:</\1\s*+>|\Z)"
    rf"|(/?[a-z][^\s/>]*+){_ATTRIBUTES}>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})[^\r\n]*")
_BLANK_LINE = re.compile(rb"\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]{1,15})[^\n]*+\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


def read_response(block: bytes) -> dict:
    """Parse a response into the applicable `RESPONSE_SCHEMA` fields. `text` is set only for HTML and plain text."""
    if not (status_match := _STATUS_LINE.match(block)):
        return {"problem": "not an HTTP response"}
    head_length = _BLANK_LINE.search(block).end()
    headers = parse_fields(block[status_match.end() : head_length].decode("latin-1"))
    headers_by_name = {name.lower(): value.lower() for name, value in headers}
    head = {
        "status_line": status_match[0].decode("latin-1"),
        "status": int(status_match[1]),
    }
    head |= {"headers": headers, "head_length": head_length}
    content_type = headers_by_name.get("content-type", "text/html")
    if not content_type.startswith((*_HTML_TYPES, "text/plain")):
        return head
    body = block[head_length:]
    if "chunked" in headers_by_name.get("transfer-encoding", ""):
        body = _dechunk_body(body)
    try:
        body = _decompress_body(
            body, headers_by_name.get("content-encoding") or "identity"
        )
    except (ValueError, zlib.error) as error:
        return head | {"problem": f"unreadable body: {error}"}
    charset, text = _decode_body(body, content_type)
    return (
        head
        | {"charset": charset}
        | (parse_html(text) if content_type.startswith(_HTML_TYPES) else {"text": text})
    )


def _dechunk_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store the dechunked body but keep the original header; such bodies are returned unchanged.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding == "identity":
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"encoded as {encoding}")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    body = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError("too large when inflated")
    return body


def _decode_body(body: bytes, content_type: str) -> tuple[str, str]:
    """Return (charset, text), detecting the charset from the BOM, header or start of the page. Defaults to UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for charset in (
        bom_charsets
        or _CHARSET.findall(content_type)
        or _CHARSET.findall(body[:1024].decode("latin-1"))
    ):
        with suppress(LookupError, UnicodeError):
            text = body.decode(charset, "replace")
            # Some codecs emit lone surrogates, which cannot be encoded as UTF-8.
            text.encode()
            return codecs.lookup(charset).name, text
    return "utf-8", body.decode(errors="replace")


def parse_html(page: str) -> dict:
    """Extract a page's `title`, `metas`, `links` and visible `text`.

    The text has one line per block element. Whitespace is preserved only inside `pre`.
    """
    leading_text, *parts = _MARKUP.split(page)
    lines = []
    fragments = [leading_text]
    metas = []
    links = []
    title, is_preformatted = None, False
    for hidden_tag, hidden_attr_text, tag, attr_text, tail_text in zip(
        *[iter(parts)] * 5
    ):
        tag = (tag or hidden_tag or "").lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append(_build_text_line(fragments, is_preformatted))
            fragments = []
            if tag == "/title" and title is None:
                title = lines[-1]
            elif tag in ("pre", "/pre"):
                is_preformatted = tag == "pre"
        elif tag in _URL_ATTRIBUTE_BY_TAG:
            if url := _parse_attributes(attr_text or hidden_attr_text or "").get(
                _URL_ATTRIBUTE_BY_TAG[tag]
            ):
                links.append((tag, url))
        elif tag == "meta" and "content" in (attrs := _parse_attributes(attr_text)):
            metas.append(
                (
                    attrs.get("name")
                    or attrs.get("property")
                    or attrs.get("http-equiv"),
                    attrs["content"],
                )
            )
        fragments.append(tail_text)
    lines.append(_build_text_line(fragments, is_preformatted))
    return {
        "title": title,
        "metas": metas,
        "links": links,
        "text": "\n".join(filter(None, lines)),
    }


def _build_text_line(fragments: list[str], is_preformatted: bool) -> str:
    text = _unescape_html("".join(fragments))
    if is_preformatted or not text:
        return text.strip("\r\n")
    text = text.replace("\n", " ")
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _parse_attributes(attr_text: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_html("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(attr_text))
    }
