"""Packages written and read back, and directories in ZIP64 form."""

from __future__ import annotations

import hashlib
import zipfile

import pyarrow as pa

from clickscrub.llm import web_archive

PAGES = [(1, "http://a/", "<p>é" + "x" * 1000), (2, "http://b/", None), (3, None, "<p>é" + "x" * 1000), (4, "http://c/", "short"), (5, "http://d/", "short")]


def test_records_come_back_with_revisits(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").repartition(2)
    packages = web_archive.write_packages(pages, f"file://{tmp_path}/packages")
    found = {int(r.record_id.rpartition(":")[2]): r for r in web_archive.read_packages(spark, packages).collect()}
    assert sum(row.records for row in packages.collect()) == len(found) == 5
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.record_type == ("revisit" if page_id == 1 else "response")
        assert row.payload == (None if page_id == 1 else payload)
    assert found[1].refers_to == "urn:page:3" and found[4].refers_to is None


def test_pages_that_share_an_id_keep_their_own_payloads(spark, tmp_path):
    copied, other = "<p>" + "x" * 1000, "<p>" + "y" * 1000
    rows = [(1, "http://a/", copied), (1, "http://b/", other), (2, "http://c/", copied)]
    packages = web_archive.write_packages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path))
    found = {r.target_uri: (r.record_type, r.payload) for r in web_archive.read_packages(spark, packages).collect()}
    assert found == {
        "http://a/": ("revisit", None),
        "http://b/": ("response", other.encode()),
        "http://c/": ("response", copied.encode()),
    }


def test_addresses_with_line_ends(spark, tmp_path):
    rows = [(1, "http://a/\r\nX-Other: 1\r\n\r\nx", "one"), (2, "http://b/\tc\n", "two")]
    packages = web_archive.write_packages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path))
    found = {r.target_uri: r.payload for r in web_archive.read_packages(spark, packages).collect()}
    assert found == {"http://a/%0D%0AX-Other: 1%0D%0A%0D%0Ax": b"one", "http://b/%09c%0A": b"two"}


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert web_archive.read_packages(spark, web_archive.write_packages(pages, str(tmp_path))).count() == 0


def test_stored_members_are_located_in_both_directory_forms(tmp_path, monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        path = str(tmp_path / f"{limit}.zip")
        with zipfile.ZipFile(path, "w") as package:
            package.writestr("packed", b"z" * 500, zipfile.ZIP_DEFLATED)
            package.writestr("first", b"0123456789abcdef")
            package.writestr("second", b"another stored member")
        data = open(path, "rb").read()
        with pa.OSFile(path) as file:
            members = {m.name: data[m.start : m.start + m.size] for m in web_archive.stored_members(file)}
        assert members == {"first": b"0123456789abcdef", "second": b"another stored member"}
