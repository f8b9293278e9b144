"""Archives written and read back, on made-up pages."""

import base64
import hashlib

import zstandard

from tabcycle.llm.warc import archived_pages, read_archives, write_archives

PAGES = [(i, f"http://a.com/{i % 50}", f"<p>{'text ' * (i % 40)}{i % 300}</p>") for i in range(900)] + [
    (2000, None, None), (2001, "http://x/ y\r\nz", ""), (1999, "é", "\0\r\n\r\nWARC/1.1\r\n"), (None, "u", "alone"), (None, "u", "<p>1</p>"), (2002, "u", "ü" * 400_000), (7, "again", PAGE7 := f"<p>{'text ' * 7}7</p>"),
]


def expected(pages, least):
    first = {}
    for i, _, html in pages:
        if i is not None and len((html or "").encode()) >= least:
            first[html or ""] = min(i, first.get(html or "", i))
    for i, _, html in pages:
        data = (html or "").encode()
        to = first.get(html or "")
        to = None if to is None or to == i else to
        yield i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if to is None else "revisit", to


def test_round_trip(spark, stored, tmp_path):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, sha1 int")
    got = archived_pages(spark, stored(pages=pages)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(PAGES, 0), key=str)
    write_archives(pages, str(tmp_path / "w"), revisit_bytes=100)
    rows = read_archives(spark, str(tmp_path / "w")).collect()
    assert sorted((tuple(r)[:5] for r in rows), key=str) == sorted(expected(PAGES, 100), key=str)
    texts = {p[0]: p[2] or "" for p in PAGES if p[0] not in (None, 7)}
    assert all(bytes(r.payload).decode() == texts[r.page_id] for r in rows if r.record_type == "response" and r.page_id in texts)
    file = next((tmp_path / "w").glob("part-*")).read_bytes()
    assert file[:4] == b"\x5d\x2a\x4d\x18" and file[8:12] == zstandard.ZstdCompressionDict(file[8 : 8 + int.from_bytes(file[4:8], "little")]).as_bytes()[:4]


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert read_archives(spark, str(tmp_path / "w")).count() == 0
