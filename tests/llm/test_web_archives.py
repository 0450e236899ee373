"""Pages come back from their archives; copies refer to one page; records are found by id. All pages are made up."""

import hashlib
from io import BytesIO

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from zstandard import ZstdDecompressor

from vidlytics.llm import web_archives
from vidlytics.llm.web_archives import ArchiveReader, page_key, record_id

COPY = "<html>" + "the same words " * 100 + "</html>"
PAGES = [
    (1, "https://example.org/a b?q=ä\r\nX: y", COPY), (9, "https://example.org/copy", COPY), (5, None, COPY), (None, "", COPY),
    (2, "http://example.net", "short"), (3, "http://example.net", "short"), (4, None, None), (-7, "x", ""),
    (6, "http://example.com/ümlaut", "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 60), (11, "http://a", "x" * 999), (12, "http://b", "x" * 999),
    (13, "http://a", "y" * 1000), (14, "http://b", "y" * 1000), (14, "http://b", "y" * 1000), (2**63 - 1, "http://long", "z" * 3_000_000),
]


@pytest.fixture(scope="module")
def archives(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("payload", F.lit(1)).withColumn("first", F.lit(2))
    return web_archives.write_archives(pages.repartition(3))


def test_every_page_comes_back(archives):
    largest = {}
    for key, _, html in PAGES:
        if len((html or "").encode()) >= 1000 and key is not None:
            largest[html] = max(key, largest.get(html, key))
    want = []
    for key, _, html in PAGES:
        data = (html or "").encode()
        first = largest.get(html)
        revisit = first is not None and first != key
        want.append((key, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None,
                     None if revisit else data))
    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"],
            None if r["payload"] is None else bytes(r["payload"])) for r in web_archives.read_archives(archives).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_urls_stay_on_their_line(archives):
    urls = {r["page_id"]: r["url"] for r in web_archives.read_archives(archives).collect()}
    assert urls[1] == "https://example.org/a%20b?q=%C3%A4%0D%0AX:%20y"
    assert urls[5] is None and urls[None] is None and urls[2] == "http://example.net"


def test_a_record_is_found_by_its_id_and_files_are_plain_zstandard(archives):
    found = set()
    for file in archives.collect():
        store, path = fs.FileSystem.from_uri(file["path"])
        with store.open_input_file(path) as stream:
            reader = ArchiveReader(stream)
            data = b"".join(reader.frames())
            space = int(data.split(b"urn:uuid:", 1)[1][:13].replace(b"-", b""), 16)
            for key, _, html in PAGES:
                if record := reader.find(record_id(key, space)):
                    found.add(key)
                    assert record[0]["WARC-Type"] == "revisit" or record[1].endswith((html or "").encode())
            assert reader.find(record_id(12345, space)) is None
            stream.seek(0)
            assert ZstdDecompressor().stream_reader(stream, read_across_frames=True).read() == data
    assert found == {key for key, _, _ in PAGES}


def test_ids_hold_their_keys():
    for key in (None, 0, 1, -1, 2**63 - 1, -(2**63), 123456789):
        assert page_key(record_id(key, 0xABCDEF123456)) == key
        assert record_id(key).version == 8


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archives.read_archives(web_archives.write_archives(empty)).count() == 0


def test_records_of_many_frames(monkeypatch):
    monkeypatch.setattr(web_archives, "FRAME_BYTES", 100)
    buffer = BytesIO()
    stream = pa.PythonFile(buffer, "w")
    writer = web_archives.ArchiveWriter(stream)
    for i in range(50):
        writer.add(record_id(i), web_archives.write_record(record_id(i), None, b"p" * i, "00" * 20, None, "2030-01-01T00:00:00Z"))
    writer.close()
    reader = ArchiveReader(pa.BufferReader(buffer.getvalue()))
    assert len(list(reader.frames())) == 50
    assert all(reader.find(record_id(i))[1].endswith(b"\r\n\r\n" + b"p" * i) for i in range(50))
