"""Derived WARC records of small pages, and the files they are written to."""

import base64
import datetime as dt
import gzip
import hashlib
import json
import re
import time

import pytest
from pyspark.sql import functions as F

from barwise.llm import warc

PAGE = """<!DOCTYPE html><html lang="de"><head><title>A &amp; B</title><style>p{}</style></head><body><!-- <a href="no"> -->
<script>var t="</p><a href='no'>";</script><h1>Head</h1><p>one <b>two</b>&nbsp;&lt;3</p><a href="/x?a=1&amp;b=2">link</a>
<a class=c href=/y>y</a></body></html>"""


def test_records_refer_to_their_response(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://a.example/", PAGE, "x"), (2, None, None, "x"), (3, "http://b.example/", "a < b <p", "x"), (1, "http://a.example/", PAGE, "x")],
        "page_id long, url string, html string, content string")
    records = warc.derived_records(warc.responses(pages)).collect()
    assert len(records) == 8
    text = next(r for r in records if r.page_id == 1 and r.record_type == "conversion")
    about = next(r for r in records if r.page_id == 1 and r.record_type == "metadata")
    assert text.content == "Head\none two <3\nlink\ny"
    meta = json.loads(about.content)
    assert (meta["title"], meta["lang"], meta["links"]) == ("A & B", "de", ["/x?a=1&b=2", "/y"])
    assert text.refers_to == about.refers_to and text.record_id != about.record_id
    for r in records:
        assert re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", r.headers)
        assert f"WARC-Refers-To: {r.refers_to}\r\n" in r.headers and f"Content-Length: {len(r.content.encode())}\r\n" in r.headers
        assert r.block_digest == "sha1:" + base64.b32encode(hashlib.sha1(r.content.encode()).digest()).decode()
    assert text.payload_digest == warc.digest(PAGE.encode())

    known = warc.derived_records(warc.responses(pages, F.lit("2020-01-02T03:04:05Z"))).first()
    assert "WARC-Date: 2020-01-02T03:04:05Z\r\n" in known.headers

    files = warc.write_warc(warc.derived_records(warc.responses(pages), dt.datetime.fromisoformat(
        text.headers.split("WARC-Date: ")[1].split("\r")[0])), str(tmp_path / "out")).collect()
    assert sum(f.records for f in files) == 8
    written = b"".join(gzip.open(tmp_path / "out" / f.file).read() for f in files)
    assert written.count(b"WARC/1.0\r\n") == 8 and f"{text.headers}\r\n{text.content}\r\n\r\n".encode() in written
    assert warc.derived_records(warc.responses(pages.limit(0))).count() == 0


def test_a_head_without_end_tag_ends_where_the_body_begins():
    head = '<html><head><meta content="a > b"><title>A <b> title</title><script>"<p>"</script>\n<link rel=x>'
    for start in ("<body>", "", "<body class=x><!-- </head> -->"):
        page = f"{head}{start}<p>one</p><a href=/x>two</a>"
        assert warc.plain_text(page) == "one\ntwo" and warc.page_metadata(page)["links"] == ["/x"]
    assert warc.plain_text(f"{head}bare text<p>one") == "bare text\none"
    assert warc.plain_text("<p>one<script>two") == warc.plain_text("<p>one<!-- two") == "one"


@pytest.mark.parametrize("start", ["<noscript>", "<template ", "<a ", "<a href=", "<head ", "<head>", "<p ", "<title>", "<title ", "<html ", "<!--", "<script>"])
def test_a_megabyte_of_unclosed_tags_takes_under_a_second(start):
    page, began = start * (1_000_000 // len(start)), time.process_time()
    warc.page_metadata(page), warc.plain_text(page)
    assert time.process_time() - began < 1


def test_unclosed_parts_hide_nothing_and_closed_ones_do():
    assert warc.plain_text("one<noscript>two</noscript>three<noscript>four") == "onethreefour"
    assert list(warc.links("<a x href='a>b'>1</a><a <a href=c><a>no</a><a href=\"d")) == ["a>b", "c"]
