"""Metadata and plain-text records derived from WARC responses.

For each response a ``metadata`` record is written (title, status, links and the
source's HTTP headers) and, if it is text, a ``conversion`` (the page's text).  Both
name the response in WARC-Refers-To and keep its URI, date and digest, so
that every derivative leads back to its source.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

GZIP = b"\x1f\x8b"
#: Compressed bytes that are unpacked at once.
PIECE_BYTES = 1 << 16
#: Bytes of derived records that are handed back to Spark at once.
OUTPUT_BYTES = 8 << 20
#: Types whose text stands between tags.
_PAGES = ("text/html", "application/xhtml+xml")

_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|$)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|title|body|blockquote|pre)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _one_line(text: str) -> str:
    """Each run of white space as one space, none at the ends."""
    return " ".join(text.split())


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(kind: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    """A WARC/1.1 record; digest and length are added."""
    lines = [("WARC-Type", kind), *headers, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in lines)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(head: bytes) -> list[tuple[str, str]]:
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines()[1:]
    return [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]


def unpack(data: bytes) -> Iterator[bytes]:
    """The content of gzip members, a piece at a time; other data as it is.
    Damaged or cut members give what they hold up to there."""
    at, member = 0, None
    if data[:2] != GZIP:
        yield data
    while at < len(data) and (member or data[at : at + 2] == GZIP):
        member = member or zlib.decompressobj(31)
        piece = data[at : at + PIECE_BYTES]
        try:
            yield member.decompress(piece)
        except zlib.error:
            return
        at += len(piece) - len(member.unused_data)
        member = None if member.eof else member


def parse_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (by lower-case name) and block of each record in WARC data given in
    pieces of any length.  Only the record being read is held.  A damaged stretch is
    skipped up to the next record; a block cut short by the end is left out."""
    pieces, held = iter(pieces), bytearray()

    def reaches(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    def find(mark: bytes, at: int) -> int:
        while (found := held.find(mark, at)) < 0:
            at = max(at, len(held) - len(mark) + 1)
            if not reaches(len(held) + 1):
                break
        return found

    skip = 0
    while (start := find(b"WARC/", skip)) >= 0:
        del held[:start]
        end = find(b"\r\n\r\n", 0)
        if end < 0:
            return
        headers = {name.lower(): value for name, value in _headers(bytes(held[:end]))}
        length = headers.get("content-length", "")
        stop = end + 4 + int(length) if re.fullmatch("[0-9]{1,15}", length) else 0
        if stop and reaches(stop):
            yield headers, bytes(held[end + 4 : stop])
            del held[:stop]
            skip = 0
        else:
            skip = len(b"WARC/")


def unchunk(body: bytes) -> bytes:
    """The body behind a chunked transfer encoding; one already undone as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = re.fullmatch(rb"[ \t]*([0-9a-fA-F]{1,15})[ \t]*(?:;.*)?", body[at:end])
        if not size:
            return b"".join(parts) if parts else body
        at = end + 2 + int(size[1], 16)
        parts.append(body[end + 2 : at])
        if at == end + 2:
            break
        at += 2
    return b"".join(parts) if parts else body


def _decompressed(body: bytes, coding: str) -> bytes | None:
    """The body behind a content encoding, None where it can't be undone."""
    if coding in ("", "identity"):
        return body
    if coding in ("gzip", "x-gzip"):
        return b"".join(unpack(body))
    if coding == "deflate":
        for window in (15, -15):  # with and without the header that the standard asks for
            try:
                return zlib.decompressobj(window).decompress(body)
            except zlib.error:
                pass
    return None


def page_text(page: str) -> str:
    """Visible text, a line for each block of the page."""
    lines = _TAG.sub("", _BREAK.sub("\n", _one_line(_HIDDEN.sub(" ", page)))).split("\n")
    return "\n".join(filter(None, (_one_line(html.unescape(line)) for line in lines)))


def derive(headers: dict[str, str], block: bytes) -> list[tuple[str, str, bytes, bytes]]:
    """Type, id, block and whole record of a response's derivatives: metadata,
    and a conversion if the body is text."""
    head, _, payload = block.partition(b"\r\n\r\n")
    fields = _headers(head)
    named = {name.lower(): value for name, value in fields}
    if "chunked" in named.get("transfer-encoding", "").lower():
        payload = unchunk(payload)
    kind = named.get("content-type", "text/html").partition(";")[0].strip().lower()
    plain = _decompressed(payload, named.get("content-encoding", "").strip().lower()) if kind.startswith("text/") or kind in _PAGES else None
    charset = re.search(r"charset=[\"']?([\w-]+)", named.get("content-type", ""), re.I)
    try:
        text = (plain or b"").decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = (plain or b"").decode("utf-8", "replace")
    page = text if kind in _PAGES else ""
    source = headers.get("warc-record-id", "")
    title = _TITLE.search(page)
    about = [("status", head.split(b"\r\n", 1)[0].decode("utf-8", "replace"))]
    about += [("title", html.unescape(title[1]))] if title else []
    about += [("outlink", html.unescape("".join(m))) for m in _LINK.findall(page)]
    about += [(f"source-{name.lower()}", value) for name, value in fields]
    metadata = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in about).encode()
    made = [("metadata", metadata, "application/warc-fields")]
    if plain is not None:
        made.append(("conversion", (page_text(page) if kind in _PAGES else text).encode("utf-8", "replace"), "text/plain; charset=utf-8"))
    records = []
    for kind, content, type_ in made:
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>"  # the same if a task runs again
        kept = [(name, headers[name.lower()]) for name in ("WARC-Target-URI", "WARC-Date") if name.lower() in headers]
        kept += [("WARC-Refers-To", source), ("X-Source-Payload-Digest", headers.get("warc-payload-digest") or digest(payload)), ("Content-Type", type_)]
        records.append((kind, own, content, format_record(kind, [("WARC-Record-ID", own), *kept], content)))
    return records


def derivatives(files: DataFrame, content_col: str = "content") -> DataFrame:
    """The derivatives of each response in WARC data, plain or compressed (one or more
    records a row, as ``spark.read.format("binaryFile")`` gives them): ``warc_type``,
    ``record_id``, ``refers_to``, ``target_uri``, the ``content`` as text, and the
    ``record`` to be written.

    Every response has a metadata row.  Those whose body is text also have a conversion
    row, made from the body with its transfer and content encodings (gzip, deflate)
    undone.  Records of other types, null, empty and unreadable data give no rows;
    repeated responses are each converted, with equal ids.
    """
    names = ["warc_type", "record_id", "refers_to", "target_uri", "content", "record"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for data in batch.column(0):
                for headers, block in parse_records(unpack(data.as_py() or b"")):
                    for kind, own, content, record in derive(headers, block) if headers.get("warc-type") == "response" else ():
                        yield kind, own, headers.get("warc-record-id"), headers.get("warc-target-uri"), content.decode("utf-8", "replace"), record

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows(batches):
            held.append(row)
            size += len(row[-1])
            if size >= OUTPUT_BYTES:
                yield pa.record_batch([pa.array(c) for c in zip(*held)], names)
                held, size = [], 0
        if held:
            yield pa.record_batch([pa.array(c) for c in zip(*held)], names)

    return files.select(content_col).mapInArrow(convert, "warc_type string, record_id string, refers_to string, target_uri string, content string, record binary")
