"""Derived WARC records: metadata and plain text of captured web pages.

Every response gives two records, a ``metadata`` one (title, language and links, as JSON)
and a ``conversion`` one (its plain text). Both refer to the response by its record id and
keep its address, date and payload digest; each also has a digest of its own block.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

I = re.IGNORECASE
#: What starts a part without visible text, and what ends it. Two of them only hide what is closed again.
HIDING = re.compile(r"<!--|<(script|style|noscript|template)\b", I)
ENDINGS = {"": re.compile("-->"), **{k: re.compile(rf"</{k}\s*>", I) for k in ("script", "style", "noscript", "template")}}
ONLY_CLOSED = ("noscript", "template")
HEAD_START = re.compile(r"<head\b", I)
#: A head ends with its end tag or, where that is left out, before the first thing that can't stand in a head.
HEAD = re.compile(
    r"<head\b(?:(?!<body\b).)*?</head\s*>"
    r"|<head\b[^>]*>(?:\s+|<title\b.*?</title\s*>|<(?:base|link|meta)\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*>)*+", re.DOTALL | I)
BREAKS = re.compile(r"<(?:/?(?:p|div|br|hr|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|blockquote|pre))\b[^>]*>?", I)
TAGS = re.compile(r"</?[a-zA-Z!][^>]*>?")
SPACES = re.compile(r"[^\S\n]+")
LINES = re.compile(r"\s*\n\s*")
TITLE_START, TITLE_END = re.compile(r"<title\b", I), re.compile(r"</title", I)
PAGE_TAG, LANGUAGE = re.compile(r"<html\b[^>]*", I), re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", I)
LINK_START, TARGET_START = re.compile(r"<a\b", I), re.compile(r"\bhref\s*=\s*", I)
TARGET = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)")


def shown(page: str) -> str:
    """The page without comments, scripts and styles, in one pass from start to end."""
    parts, kept_to, at, never_closed = [], 0, 0, set()
    while start := HIDING.search(page, at):
        kind = (start[1] or "").lower()
        end = None if kind in never_closed else ENDINGS[kind].search(page, start.end())
        if end is None and kind in ONLY_CLOSED:
            never_closed.add(kind)
            at = start.end()
            continue
        parts.append(page[kept_to:start.start()])
        kept_to = at = end.end() if end else len(page)
    return "".join([*parts, page[kept_to:]])


def visible(page: str) -> str:
    """The page without comments, scripts, styles and its head."""
    page = shown(page)
    start = HEAD_START.search(page)
    head = start and HEAD.match(page, start.start())
    return page[:head.start()] + page[head.end():] if head else page


def plain_text(page: str) -> str:
    """Readable text of a page: no markup, scripts, styles or head; one line per block."""
    text = TAGS.sub("", BREAKS.sub("\n", visible(page)))
    return LINES.sub("\n", SPACES.sub(" ", html.unescape(text))).strip()


def links(page: str) -> Iterator[str]:
    """The targets of all links, in order."""
    at = 0
    while start := LINK_START.search(page, at):
        at = page.find(">", start.end())
        at = end = len(page) if at < 0 else at
        target = TARGET_START.search(page, start.end(), end)
        while target:
            if value := TARGET.match(page, target.end()):
                yield html.unescape(value[value.lastindex])
                at = value.end()
                break
            target = TARGET_START.search(page, target.end(), end)


def page_metadata(page: str) -> dict:
    """Title, declared language and link targets in order; links in comments and scripts don't count."""
    title, tag = TITLE_START.search(page), PAGE_TAG.search(page)
    text_start = title and page.find(">", title.end()) + 1
    title_end = text_start and TITLE_END.search(page, text_start)
    language = tag and LANGUAGE.search(tag[0])
    return {
        "title": LINES.sub(" ", html.unescape(page[text_start:title_end.start()])).strip() if title_end else None,
        "lang": language[1] if language else None,
        "links": list(links(visible(page)))}


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: str) -> str:
    """A record id that depends on the parts alone, so that a repeated task gives the same one."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(0).join(parts))}>"


def responses(pages: DataFrame, captured: Column | None = None) -> DataFrame:
    """Response records of a page table ``page_id, url, html``.

    The table has no protocol headers, so each gets those of a plain successful answer.
    ``captured`` is the time of capture as a WARC date, where it is known.
    """
    name = F.sha1(F.concat_ws("\0", F.col("page_id").cast("string"), "url", "html"))
    parts = [F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return pages.select(
        "page_id", F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"), (captured if captured is not None else F.lit(None)).cast("string").alias("date"),
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8").alias("http_headers"),
        F.col("html").alias("payload"))


COLUMNS = ("page_id", "record_type", "record_id", "refers_to", "target_uri", "payload_digest", "block_digest",
           "content_length", "headers", "content")


def derived_records(source: DataFrame, created: dt.datetime | None = None) -> DataFrame:
    """Two records for every row of ``responses``, in the columns of ``COLUMNS``.

    ``headers`` is the complete WARC header, with the response's protocol headers in a
    field of the metadata record's content. A null payload is an empty page; a null
    address leaves its header out; copies of a response give copies of records. Records
    have the date of their response or, where that is null, the time ``created`` (now,
    unless given), the same for all.
    """
    now = (created or dt.datetime.now(dt.UTC)).astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(page_id: object, source_id: str, uri: str | None, date: str | None, http: str | None,
                payload: str | None) -> Iterator[tuple]:
        page = payload or ""
        payload_digest = digest(page.encode())
        metadata = json.dumps({"http_headers": http, **page_metadata(page)}, ensure_ascii=False)
        for kind, form, content in (("metadata", "application/json", metadata),
                                    ("conversion", "text/plain; charset=utf-8", plain_text(page))):
            block = content.encode()
            fields = {
                "WARC-Type": kind, "WARC-Record-ID": record_id(source_id, kind), "WARC-Refers-To": source_id,
                "WARC-Target-URI": uri and re.sub(r"[\r\n]+", " ", uri), "WARC-Date": date or now,
                "WARC-Source-Payload-Digest": payload_digest, "WARC-Block-Digest": digest(block),
                "Content-Type": form, "Content-Length": str(len(block))}
            header = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
            yield (page_id, kind, fields["WARC-Record-ID"], source_id, uri, payload_digest,
                   fields["WARC-Block-Digest"], len(block), header, content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = [batch.column(0).type, *[pa.string()] * 6, pa.int64(), pa.string(), pa.string()]
            for at in range(0, len(batch), 500):
                rows = [r for x in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True) for r in records(*x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=list(COLUMNS))

    id_type = source.schema["page_id"].dataType.simpleString()
    return source.select("page_id", "record_id", "target_uri", "date", "http_headers", "payload").mapInArrow(
        run, f"page_id {id_type}, record_type string, record_id string, refers_to string, target_uri string, "
             "payload_digest string, block_digest string, content_length long, headers string, content string")


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write records to compressed WARC files, one per task, and list the files: ``file, records``.

    Each record is a gzip member of its own. Files of failed tasks aren't in the list,
    which is stored beside them in ``<folder>/files``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for header, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    out.write(gzip.compress(f"{header}\r\n{content}\r\n\r\n".encode(), 6, mtime=0))
                    count += 1
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    files = records.select("headers", "content").mapInArrow(run, "file string, records long")
    files.write.parquet(f"{folder}/files")
    return records.sparkSession.read.schema(files.schema).parquet(f"{folder}/files")
