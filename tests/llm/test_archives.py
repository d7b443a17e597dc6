import base64
import gzip
import hashlib
import os

from cartwheel.llm import archives
from cartwheel.session import work_dir


def test_archives_give_back_every_payload(spark):
    odd = "WARC/1.1\r\nContent-Length: 5\r\n\r\nabc\r\n\r\n"
    pages = [(5, "http://a/ 1\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u", None), (7, "u", ""), (1, "u", odd), (3, "u", "x\n" * 5000 + "y" * 9000),
             (4, "u", "\r\n"), (2, "u", "<p>é</p>"), (None, "u", "<p>é</p>"), (None, "u", "only here")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as bytes", "3 as n")
    path = work_dir(spark, "test-archives")
    archives.write_archives(df, path)
    chunks = archives.read_archives(spark, path, chunk_bytes=1000).collect()
    payloads = {}
    for r in sorted(chunks, key=lambda r: r["chunk"]):
        assert len(r["data"]) <= 1000
        if r["record_type"] == "response" and r["record_id"] != "<urn:page:null>" and r["record_id"] != "<urn:page:2>":
            payloads[r["record_id"]] = payloads.get(r["record_id"], b"") + r["data"]
            assert r["digest_so_far"] == base64.b32encode(hashlib.sha1(payloads[r["record_id"]]).digest()).decode()
    assert payloads["<urn:page:1>"].decode() == odd
    assert payloads["<urn:page:3>"].decode() == pages[5][2]
    assert payloads["<urn:page:4>"] == b"\r\n"
    index = archives.page_index(archives.read_archives(spark, path, with_data=False)).collect()
    first = {"<p>é</p>": 2, "": 7}
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        leader = first.get(html or "", page_id)
        expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if leader == page_id else "revisit", None if leader == page_id else leader))
    assert sorted(map(str, map(tuple, index))) == sorted(map(str, expected))


def test_files_are_plain_warc(spark):
    path = work_dir(spark, "test-archives")
    archives.write_archives(spark.createDataFrame([(1, "http://a", "hi")], "page_id long, url string, html string"), path)
    local = path.removeprefix("file:")
    data = b"".join(gzip.open(os.path.join(local, f)).read() for f in os.listdir(local) if f.endswith(".gz"))
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and data.endswith(b"Content-Length: 2\r\n\r\nhi\r\n\r\n")


def test_empty_table(spark):
    path = work_dir(spark, "test-archives")
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert archives.page_index(archives.read_archives(spark, path)).count() == 0
