import base64
import hashlib

import pytest

from lossrun.llm import warc


def expected(rows):
    payloads = {i: (h or "").encode() for i, _, h, *_ in rows}
    last = {p: max(i for i in payloads if payloads[i] == p) for p in payloads.values()}
    digest = lambda p: base64.b32encode(hashlib.sha1(p).digest()).decode()
    return {(i, len(p), digest(p), "response" if last[p] == i else "revisit", None if last[p] == i else last[p]) for i, p in payloads.items()}


@pytest.mark.parametrize("version", [1, 2])
def test_pages_survive_both_formats(spark, version, monkeypatch):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n\n1 2 3\n", "x" * 100_000, "<p>a</p>", "\n", "\r\n\r\n"]
    rows = [(i, u, h, "clash") for i, (u, h) in enumerate(zip(["http://a/b c", None, "", "http://a/"] * 3, html, strict=False))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_type string")
    found = warc.archived_pages(pages, version).collect()
    assert {tuple(r)[:5] for r in found} == expected(rows) and len(found) == len(rows)
    assert len({r.record_id for r in found}) == len(rows)
    assert warc.archived_pages(pages.limit(0), version).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    pages = spark.createDataFrame([(None, "u", "a"), (1, "u", "a"), (1, "u", "a")], "page_id long, url string, html string")
    assert sorted((r.page_id or 0, r.record_type) for r in warc.archived_pages(pages).collect()) == [(0, "response"), (1, "response"), (1, "response")]


def test_arc_fields_depend_on_the_version():
    for version in (1, 2):
        data = warc.arc_header(version, "f") + b"\n".join(warc.arc_record(version, "http://a/", i, b"\n\nhttp://b/ 1 2 t 5\n") for i in range(3)) + b"\n"
        records = list(warc.parse_arc(data))
        assert len(records) == 3 and all(list(r.fields) == warc.ARC_FIELDS[version] for r in records)
    with pytest.raises(ValueError):
        list(warc.parse_arc(data[:-30]))
    text = warc.to_warc(records[0], None).decode()
    assert "WARC-Type: response" in text and "WARC-Date: 1970-01-01T00:00:00Z" in text
