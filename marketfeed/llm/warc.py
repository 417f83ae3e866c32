"""Web archives: write pages as WARC records, and read archives back record by record.

Every record is a gzip member of its own. A page whose payload another page already holds becomes
a ``revisit`` record that refers to it. Spark commits the files, so lost or repeated tasks leave no
partial archives; a reader inflates one member at a time and takes as many bytes as the record's
header announces.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A member that inflates to nothing. It stands where Spark's text writer puts its line ends.
EMPTY_MEMBER = bytes.fromhex("1f8b080000000000000303000000000000000000")
READ_SCHEMA = ("id long, url string, record_type string, refers_to long, payload_digest string, "
               "payload_bytes long, payload binary, record_id string")
#: The record ID of a page that ``write_archives`` wrote.
PAGE_ID = re.compile(r"<urn:page:(-?\d+)>")
BLOCK = 1 << 16


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header_value(text: str) -> str:
    """Text with its control characters percent-encoded, so that it stays on one header line."""
    return "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in text)


def record(id_: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    body = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{id_}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {header_value(url)}")
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += [
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"WARC-Block-Digest: sha1:{payload_digest(body)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", "",
    ]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + body + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z", records_per_file: int = 20_000) -> None:
    """Write one record per row into the files of ``folder``, which must not exist yet.

    The payload is the html in UTF-8, a null one empty. Of rows with equal payloads, that with the
    largest id is the response and the others revisit it. Ids are integers without repeats. A null
    URL leaves out its header line. A file takes ``records_per_file`` records at most, as readers
    hold a file at a time.
    """
    pages = pages.select(F.col(id).cast("long").alias("id"), F.col(url).alias("url"),
                         F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    digests = pages.select("id", F.sha1("payload").alias("digest"))
    copies = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    pages = pages.withColumn("digest", F.sha1("payload")).join(copies, "digest", "left")

    @F.pandas_udf("binary")
    def members(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for ids, urls, payloads, targets in batches:
            yield pd.Series([
                gzip_member(record(i, u, p, None if pd.isna(t) or int(t) == i else int(t), date))
                for i, u, p, t in zip(ids, urls, payloads, targets)
            ])

    # The text writer puts out a string's bytes as they are, and these line ends.
    lines = pages.select(members("id", "url", "payload", "refers_to").cast("string").alias("value"))
    writer = lines.write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
    writer.option("maxRecordsPerFile", records_per_file).text(folder)


class Members:
    """A byte stream over gzip members: inflates as much as is asked for, across input blocks."""

    def __init__(self, blocks: Iterable[bytes]):
        self.blocks, self.raw, self.ready, self.unzip = iter(blocks), b"", bytearray(), None

    def more(self) -> bool:
        """Inflate a further piece; False at the end of the archive."""
        if self.unzip is not None and self.unzip.eof:
            self.raw, self.unzip = self.unzip.unused_data, None
        while not self.raw:
            block = next(self.blocks, None)
            if block is None:
                if self.unzip is not None:
                    raise ValueError("the archive ends within a gzip member")
                return False
            self.raw = block
        self.unzip = self.unzip or zlib.decompressobj(31)
        self.ready += self.unzip.decompress(self.raw, BLOCK * 16)
        self.raw = self.unzip.unconsumed_tail
        return True

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self.more():
                raise ValueError("the archive ends within a record")
        data = bytes(self.ready[:n])
        del self.ready[:n]
        return data

    def header(self) -> bytes | None:
        """Everything up to the next empty line; None at the end."""
        start = 0
        while (end := self.ready.find(b"\r\n\r\n", start)) < 0:
            start = max(0, len(self.ready) - 3)
            if not self.more():
                if self.ready:
                    raise ValueError("the archive ends within a header")
                return None
        return self.take(end + 4)


def header_fields(lines: list[str]) -> dict[str, str]:
    """Header lines by their name in lower case."""
    return {name.strip().lower(): value.strip(" \t") for name, _, value in (line.partition(":") for line in lines)}


def page_number(record_id: str | None) -> int | None:
    match = PAGE_ID.fullmatch(record_id or "")
    return int(match[1]) if match else None


def read_records(blocks: Iterable[bytes]) -> Iterator[tuple]:
    """The records of one archive in order, as in READ_SCHEMA; a wrong digest or frame raises.

    SHA-1 digests are verified where a record has them. That of a chunked payload is not, as crawlers
    differ in whether it covers the chunks' frames.
    """
    stream = Members(blocks)
    while (head := stream.header()) is not None:
        first, *lines = head.decode("utf-8", "replace").rstrip("\r\n").split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {first[:40]!r}")
        fields = header_fields(lines)
        body = stream.take(int(fields["content-length"]))
        if stream.take(4) != b"\r\n\r\n":
            raise ValueError("a record's length doesn't fit its header")
        http, payload = {}, body
        if fields.get("content-type", "").startswith("application/http"):
            top, _, payload = body.partition(b"\r\n\r\n")
            http = header_fields(top.decode("latin-1").split("\r\n")[1:])
        revisit = fields["warc-type"] == "revisit"
        stated = fields.get("warc-payload-digest", "")
        checks = [(fields.get("warc-block-digest", ""), body)]
        if not revisit and "transfer-encoding" not in http:
            checks.append((stated, payload))
        if any(digest.startswith("sha1:") and digest[5:] != payload_digest(data) for digest, data in checks):
            raise ValueError(f"{fields['warc-record-id']}: the digest differs")
        length = http.get("content-length", "")
        size = len(payload) if not revisit else int(length) if length.isdigit() else None
        digest = stated.removeprefix("sha1:") or (None if revisit else payload_digest(payload))
        yield (page_number(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
               page_number(fields.get("warc-refers-to")), digest, size, None if revisit else payload, fields["warc-record-id"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder's archives: READ_SCHEMA; a revisit's payload is null.

    ``payload_digest`` and ``payload_bytes`` are those of the full payload also for a revisit.
    Archives of other writers can be read too: ``record_id`` names every record, and ``id`` and
    ``refers_to`` are null unless ``write_archives`` wrote it. The payload of a record that is no
    HTTP message is its whole block.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in READ_SCHEMA.split(", ")]
        types = {"id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"}
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for row in read_records(content[i : i + BLOCK] for i in range(0, len(content), BLOCK)):
                    rows.append(row)
                    held += len(row[6] or b"")
                    if held > 1 << 24:
                        yield pd.DataFrame(rows, columns=names).astype(types)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names).astype(types)

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(read, READ_SCHEMA)
