import gzip

import pytest

from marketfeed.llm.warc import gzip_member, payload_digest, read_archives, read_records, record, write_archives

PAGES = [
    (1, "http://a.com/", "<html>é</html>"), (2, None, "<html>é</html>"), (3, "http://c.com/\r\nx: y", None), (4, "d", ""),
    (5, "e", "\r\n\r\nWARC/1.1\r\n\n" * 3), (6, "f", "long " * 300_000), (7, "g", "<html>é</html>"), (8, "h", "one"),
]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x", "y") for p in PAGES], "page_id long, url string, html string, digest string, n string")
    write_archives(pages, f"{tmp_path}/warc")
    got = {r.id: r for r in read_archives(spark, f"{tmp_path}/warc").collect()}
    assert len(got) == len(PAGES)
    for id_, url, html in PAGES:
        payload = (html or "").encode()
        largest = max(i for i, _, h in PAGES if (h or "") == (html or ""))
        assert got[id_].payload_digest == payload_digest(payload)
        assert got[id_].payload_bytes == len(payload)
        assert got[id_].record_type == ("response" if id_ == largest else "revisit")
        assert got[id_].refers_to == (None if id_ == largest else largest)
        assert got[id_].payload == (payload if id_ == largest else None)
        assert got[id_].url == (url and url.replace("\r", "%0D").replace("\n", "%0A"))


def test_files_are_plain_gzip(spark, tmp_path):
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/warc")
    [file] = tmp_path.glob("warc/part-*")
    assert gzip.decompress(file.read_bytes()).count(b"WARC-Record-ID") == len(PAGES)


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/warc")
    assert read_archives(spark, f"{tmp_path}/warc").collect() == []


def test_reads_blocks_of_any_size_and_finds_damage():
    data = b"".join(gzip_member(record(i, "u", b"payload" * i, None, "d")) for i in range(5))
    for step in (1, 7, 1000):
        assert [r[0] for r in read_records(data[i : i + step] for i in range(0, len(data), step))] == list(range(5))
    with pytest.raises(ValueError, match="ends within"):
        list(read_records([data[:-10]]))
    changed = record(1, "u", b"payload", None, "d").replace(b"payload\r\n", b"Payload\r\n")
    with pytest.raises(ValueError, match="digest"):
        list(read_records([gzip_member(changed)]))


def test_archives_are_cut(spark, tmp_path):
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/warc", records_per_file=3)
    assert len(list(tmp_path.glob("warc/part-*"))) == 3
    assert read_archives(spark, f"{tmp_path}/warc").count() == len(PAGES)


def test_records_of_other_writers(spark, tmp_path):
    """Records as crawlers write them, made up for the test."""
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhi\r\n0\r\n\r\n"
    plain = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\nhello"
    records = [
        ("warcinfo", "application/warc-fields", "", b"software: x\r\n"),
        ("request", "application/http; msgtype=request", "", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
        ("response", "application/http;msgtype=response", f"WARC-Payload-Digest:sha1:{payload_digest(b'hi')}\r\n", chunked),
        ("response", "application/http", f"WARC-Payload-Digest: sha1:{payload_digest(b'hello')}\r\nWARC-Target-URI: http://a/\r\n", plain),
        ("revisit", "application/http", "WARC-Refers-To: <urn:uuid:3>\r\n", b"HTTP/1.1 304 Not Modified\r\n\r\n"),
        ("resource", "text/plain", "", b""),
    ]
    data = b"".join(gzip_member(
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{i}>\r\nContent-Type: {type_}\r\n{more}Content-Length: {len(body)}\r\n\r\n".encode()
        + body + b"\r\n\r\n") for i, (kind, type_, more, body) in enumerate(records))
    (tmp_path / "crawl.warc.gz").write_bytes(data)
    got = {r.record_id: r for r in read_archives(spark, str(tmp_path)).collect()}
    assert [got[f"<urn:uuid:{i}>"].record_type for i in range(6)] == [r[0] for r in records]
    assert all(r.id is None and r.refers_to is None for r in got.values())
    assert [got[f"<urn:uuid:{i}>"].payload for i in (0, 3, 4, 5)] == [b"software: x\r\n", b"hello", None, b""]
    assert got["<urn:uuid:3>"].url == "http://a/"
    with pytest.raises(ValueError, match="digest"):
        list(read_records([gzip_member(b"".join([
            b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Block-Digest: sha1:A\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"]))]))
