from __future__ import annotations

import base64
import hashlib
import zipfile

import pytest
from pyarrow import fs

from sightline.llm import web_archives as wa


@pytest.mark.parametrize("wide", [False, True])
def test_pages_come_back_whole(spark, scratch, monkeypatch, wide):
    monkeypatch.setattr(wa, "RANGE_BYTES", 500)
    pages = {5: "<p>å</p>", 3: "<p>å</p>", 9: None, 8: "", 4: "a\r\n\r\nContent-Length: 7\r\n\r\nb", 6: "x" * 90_000, 7: "<p>å</p>"}
    rows = [(i, "http://a.b/ø?q=1 2\n" if i % 2 else None, h, "x") for i, h in pages.items()]
    archives = wa.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), f"{scratch}/archives")
    assert sum(r["records"] for r in archives.collect()) == 7
    found = {r["page"]: r for r in wa.read_archives(archives).collect()}
    for i, html in pages.items():
        data = (html or "").encode()
        first = min(j for j, h in pages.items() if (h or "") == (html or ""))
        assert found[i]["payload_bytes"] == len(data)
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("response", None) if i == first else ("revisit", first))
        assert found[i]["payload"] == (data if i == first else None)


def test_directory_reads_zip64_fields(scratch, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = f"{scratch}/wide.zip"
    with zipfile.ZipFile(path, "w", allowZip64=True) as archive:
        for name in ("first", "second"):
            with archive.open(name, "w", force_zip64=True) as member:
                member.write(name.encode() * 9)
        archive.writestr(zipfile.ZipInfo("packed"), "z" * 99, zipfile.ZIP_DEFLATED)
        archive.comment = b"a comment"
    with fs.LocalFileSystem().open_input_file(path) as file:
        members = wa.directory(file)
        assert sorted(members) == ["first", "second"]
        file.seek(members["second"][0])
        assert file.read(members["second"][1]) == b"second" * 9


def test_no_pages(spark, scratch):
    archives = wa.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert wa.read_archives(archives).count() == 0
