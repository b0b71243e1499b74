"""Web archives: what is written comes back, also from packages with 64-bit fields, comments and other members."""

import hashlib
import io
import zipfile

import duckdb
import pytest

from skyforge.llm import queries as Q
from skyforge.llm.web_archives import package_members, read_records, write_archives


@pytest.fixture(scope="module")
def pages():
    """Made-up pages: copies in one large and many small groups, short copies, and odd cases."""
    copies = [f"<p>{'copied ' * 20}{k % 7}</p>" for k in range(300)]
    return list(enumerate([None, "", "é" * 49, "é" * 49, "é" * 50, "é" * 50, "a\r\n\r\nContent-Length: 5\r\n" * 9, "x" * 3_000_000, *copies, *["<b>same</b>" * 30] * 200], 10))


def test_packages_hold_every_page_once(spark, pages, tmp_path):
    urls = [None, "", "http://a.example/ü?q=a b\r\nX: y", "http://b.example/"]
    rows = [(i, urls[i % 4], html, "x") for i, html in pages] + [(None, "http://c.example/", "no id", "x")]
    packages = write_archives(spark.createDataFrame(rows, "id bigint, url string, payload string, digest string").repartition(5), str(tmp_path / "web"), most_bytes=4000)
    assert packages.count() > 5 and packages.agg({"records": "sum"}).first()[0] == len(pages)
    first = {}
    for i, html in pages:
        first.setdefault(html, i)
    got = {r["record_id"]: r for r in read_records(packages).collect()}
    assert len(got) == len(pages)
    for i, html in pages:
        record, payload = got[f"<urn:record:{i}>"], (html or "").encode()
        revisit = len(payload) >= 100 and first[html] != i
        assert record["record_type"] == ("revisit" if revisit else "response")
        assert record["refers_to"] == (f"<urn:record:{first[html]}>" if revisit else None)
        assert record["payload"] == (None if revisit else payload) and record["payload_bytes"] == len(payload)
        assert record["payload_digest"] == hashlib.sha256(payload).hexdigest()


def test_no_pages_no_packages(spark, tmp_path):
    packages = write_archives(spark.createDataFrame([], "id bigint, url string, payload string"), str(tmp_path / "none"))
    assert packages.count() == 0 and read_records(packages).count() == 0


@pytest.mark.parametrize("limit", [None, 5])
def test_members_are_found(monkeypatch, limit):
    """With the ``limit``, sizes, places and the number of members stand in 64-bit fields, as in packages over 4 GB."""
    if limit:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    held = {"archive/data.warc.gz": b"0123456789" * 50, "indexes/index.cdxj": b"places", "empty": b""}
    with zipfile.ZipFile(target := io.BytesIO(), "w") as package:
        package.comment = b"a comment with PK\x05\x06 in it, longer than an end record is"
        for name, data in held.items():
            package.writestr(name, data)
        package.writestr("packed", b"a" * 500, zipfile.ZIP_DEFLATED)
    data = target.getvalue()
    members = package_members(target, len(data))
    assert {name: data[start:start + length] for name, (start, length) in members.items()} == held


def test_other_files_are_refused():
    with pytest.raises(ValueError, match="not a ZIP package"):
        package_members(io.BytesIO(b"plain text"), 10)


def test_query_equals_its_statement(spark, pages, tmp_path):
    frame = spark.createDataFrame([(i, "http://a.example/", html) for i, html in pages], "page_id bigint, url string, html string")
    frame.write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'")
        want = db.execute(Q.WEB_RECORDS_SQL).fetchall()
    got = Q.archived_pages(spark, str(tmp_path))
    assert got.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
