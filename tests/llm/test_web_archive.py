"""Round trip of pages through WARC packages, and the ZIP reader against zipfile."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zipfile

import pyarrow as pa
from pyarrow import fs

from screenloop.llm import web_archive
from screenloop.llm.web_archive import read_index, read_records, write_packages, zip_members


def test_round_trip(spark):
    html = [None, "", "<p>one</p>", "<p>é\r\n\r\nWARC/1.1</p>", "<p>one</p>", "x" * 3_000_000, "<p>one</p>", "\x00"]
    rows = [(10 - i, f"http://a.example/ü?{i}\n", h, "extra") for i, h in enumerate(html)] + [(None, None, "<p>one</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    back = {r["page_id"]: r for r in read_records(read_index(write_packages(pages))).collect()}
    assert len(back) == len(rows)
    for page, _, text, _ in rows:
        payload = (text or "").encode()
        same = [p for p, _, t, _ in rows if (t or "") == (text or "") and p is not None]
        first = min(same)
        row = back[page]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page == first:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, payload)
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", first, None)


def test_records_have_all_mandatory_fields_and_references_resolve(spark):
    rows = [(3, "http://a.example/3", "same"), (1, None, "same"), (2, "http://a.example/2", "other"), (None, "http://a.example/", "same")]
    packages = write_packages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2))
    records = []
    for package in packages.collect():
        store, path = web_archive._open_store(package["path"])
        with zipfile.ZipFile(store.open_input_file(path)) as archive:
            data = gzip.decompress(archive.read(web_archive.RECORDS))
        while data:  # records follow one another, as any WARC reader expects
            head, _, rest = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert version == "WARC/1.1" and rest[length : length + 4] == b"\r\n\r\n"
            records.append(fields)
            data = rest[length + 4 :]
    assert len(records) == 4
    by_id = {f["WARC-Record-ID"]: f for f in records}
    assert len(by_id) == 4
    for fields in records:
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI", "Content-Length"} <= set(fields)
        if fields["WARC-Type"] == "revisit":
            target = by_id[fields["WARC-Refers-To"]]
            assert fields["WARC-Profile"] == web_archive.SAME_PAYLOAD
            assert (target["WARC-Type"], target["Page-ID"]) == ("response", "1")
            assert target["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]


def test_hadoop_names_of_s3_are_understood(monkeypatch):
    monkeypatch.setattr(web_archive, "fs", type("Files", (), {"FileSystem": type("System", (), {"from_uri": staticmethod(str)})}))
    assert [web_archive._open_store(f"{x}://bucket/a") for x in ("s3a", "s3n", "s3")] == ["s3://bucket/a"] * 3


def test_equal_pages_fill_several_packages(spark):
    pages = spark.range(25).selectExpr("id AS page_id", "'http://a.example/' AS url", "'' AS html").coalesce(1)
    packages = write_packages(pages, max_records=10)
    assert max(r["n_records"] for r in packages.collect()) <= 10
    assert sorted(r["page_id"] for r in read_records(read_index(packages)).collect()) == list(range(25))


def test_directory_with_and_without_zip64(tmp_path, monkeypatch):
    for limit in (None, 10):
        if limit:  # makes zipfile write ZIP64 records for small files too
            monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
            monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
        path = f"{tmp_path}/{limit}.zip"
        with zipfile.ZipFile(path, "w") as package:
            for name in ("first", "second/é"):
                with package.open(name, "w", force_zip64=bool(limit)) as member:
                    member.write(name.encode() * 20)
            package.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
            package.comment = b"note"
        with fs.LocalFileSystem().open_input_file(path) as file:
            members = zip_members(file)
            assert set(members) == {"first", "second/é"}
            for name, member in members.items():
                assert web_archive._read(file, member.start, member.size) == name.encode() * 20


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(read_index(write_packages(none))).count() == 0


def test_batch_of_no_rows():
    assert isinstance(web_archive._batch([]), pa.RecordBatch)
