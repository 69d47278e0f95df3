"""Extract the payload, text and links from an HTTP response. All regexes run in linear time, even on malformed HTML."""

import codecs
import html
import re
import zlib
from io import BytesIO
from typing import NamedTuple

# Payloads that would inflate beyond this size are treated as decompression bombs and reported as undecodable.
MAX_INFLATED_BYTES = 256 << 20

_INSIDE_TAG = r"""[^<>]*(?:>|(?=<)|\Z)"""
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|title)\b[^<>]*>?(.*?)(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_BLOCKS = (
    "p|br|li|div|h[1-6]|ul|ol|dl|dt|dd|tr|td|th|hr|pre|nav|main|form|table|aside|figure|footer|header|option|"
    "address|article|caption|section|blockquote|figcaption"
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCKS})\b{_INSIDE_TAG}", re.I)
_OTHER_TAG = re.compile(rf"<[/!?A-Za-z]{_INSIDE_TAG}")
_ANCHOR = re.compile(r"<a(\s[^<>]*)>([^<]*)", re.I)
_HREF = re.compile(r"""\shref ?= ?(?:"([^"]*)|'([^']*)|(\S*))""", re.I)
_CHARSET = re.compile(rb"""charset ?= ?["']?([\w-]+)""", re.I)
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CONTENT_HEADER = re.compile(
    rb"\n(content-type|content-encoding|transfer-encoding):[ \t]*([^\r\n]*)"
)


class Page(NamedTuple):
    """A parsed HTTP response.

    ``outcome`` is ``converted``, or the reason no text was extracted: ``not_http``, ``not_text`` or ``undecodable``.
    """

    outcome: str
    http_head: str | None = None
    payload_start: int = 0
    title: str | None = None
    text: str | None = None
    links: list[tuple[str, str]] | None = None


def parse_response(message: bytes | None) -> Page:
    if not (message or b"").startswith(b"HTTP/"):
        return Page("not_http")
    raw_headers, body = (*_HEAD_END.split(message, 1), b"")[:2]
    http_metadata = raw_headers.decode("latin-1"), len(message) - len(body)
    headers = dict(_CONTENT_HEADER.findall(raw_headers.lower()))
    media_type = headers.get(b"content-type", b"text/html")
    if not media_type.startswith(
        (b"text/html", b"application/xhtml+xml", b"text/plain")
    ):
        return Page("not_text", *http_metadata)
    try:
        if b"chunked" in headers.get(b"transfer-encoding", b""):
            body = _decode_chunked(body)
        if headers.get(b"content-encoding", b"").strip() not in (b"", b"identity"):
            body = _decompress(body)
    except (ValueError, OverflowError, zlib.error):
        return Page("undecodable", *http_metadata)
    source = _decode_body(body, media_type)
    if media_type.startswith(b"text/plain"):
        return Page("converted", *http_metadata, None, source, [])
    return Page("converted", *http_metadata, *_parse_html(source))


def _parse_html(source: str) -> tuple[str | None, str, list[tuple[str, str]]]:
    """Return the title, the visible text (one line per block element), and each link's URL and anchor text."""
    parts = _HIDDEN_CONTENT.split(source.replace("\0", ""))
    titles = (
        _to_plain_text(content)
        for tag, content in zip(parts[1::3], parts[2::3])
        if tag and tag.lower() == "title"
    )
    visible_html = "".join(parts[::3])
    links = [
        (
            html.unescape(href_match[href_match.lastindex]).strip(),
            _to_plain_text(anchor_text),
        )
        for attributes, anchor_text in _ANCHOR.findall(visible_html)
        if (href_match := _HREF.search(attributes))
    ]
    blocks = _OTHER_TAG.sub("", _BLOCK_TAG.sub("\0", visible_html)).split("\0")
    return (
        next(titles, None),
        "\n".join(filter(None, map(_to_plain_text, filter(None, blocks)))),
        links,
    )


def _to_plain_text(markup: str) -> str:
    text = html.unescape(markup).strip()
    # Fast path: the only whitespace that printable text can contain is the ASCII space.
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = BytesIO(body), []
    while (size := int(stream.readline().partition(b";")[0].strip() or b"0", 16)) > 0:
        chunks.append(stream.read(size))
        stream.readline()
    return b"".join(chunks)


def _decompress(body: bytes) -> bytes:
    """Decompress a gzip or zlib stream."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    content = decompressor.decompress(body, MAX_INFLATED_BYTES)
    if not decompressor.eof:
        raise ValueError("The payload is cut short or too large")
    return content


def _decode_body(body: bytes, media_type: bytes) -> str:
    """Decode the body using the charset from the BOM, the HTTP header or the start of the page, defaulting to UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET.search(media_type) or _CHARSET.search(body, 0, 1024)
    charset = (
        charset_match[1].decode().lower()
        if charset_match and not body.startswith(codecs.BOM_UTF8)
        else "utf-8"
    )
    if charset != "utf-8":
        try:
            # Re-encode because some codecs can produce lone surrogates, which are invalid in UTF-8.
            body = body.decode(charset, "replace").encode(errors="replace")
        except (LookupError, UnicodeError):
            return body.decode(errors="replace")
    return body.decode("utf-8-sig", "replace")
