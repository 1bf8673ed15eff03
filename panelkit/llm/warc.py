"""WARC archives with one gzip member per record, and the index that makes them seekable.

Crawlers may write an archive as one gzip stream, which has to be inflated from its start to reach any
record. The normaliser inflates such a stream once, in bounded memory, rewrites every record as a gzip
member of its own and writes offset, length and id of each member to an index file beside the archive.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.exact_dedup import repeated_key_test
from panelkit.llm.storage import WorkFolder

ARCHIVE_BYTES = 256 << 20  # payload after which a task starts the next archive
CHUNK = 1 << 20
LEVEL = 4
GZIP = 31  # window bits that make zlib read and write gzip members
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


@dataclass
class Record:
    """Header fields and content block of one WARC record."""

    fields: dict[str, str]
    block: bytes

    def encoded(self) -> bytes:
        lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in self.fields.items())]
        head = "\r\n".join([*lines, f"Content-Length: {len(self.block)}", "", ""])
        return head.encode("utf-8", "replace") + self.block + b"\r\n\r\n"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(
    page_id: int | str | None, url: str | None, payload: bytes, refers_to: int | str | None, date: str
) -> Record:
    """A response record with the whole payload, or a revisit of the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    kind = "response" if refers_to is None else "revisit"
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = "".join(url.splitlines())
    fields |= {"WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        return Record(fields, http.encode() + payload)
    fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    return Record(fields, http.encode())


def read_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Records of an uncompressed archive that arrives in pieces; holds one record at a time."""
    source, buffer = iter(chunks), bytearray()

    def fill(size: int) -> bool:
        while len(buffer) < size:
            more = next(source, None)
            if more is None:
                return False
            buffer.extend(more)
        return True

    while True:
        searched = 0
        while (end := buffer.find(b"\r\n\r\n", searched)) < 0:
            searched = max(0, len(buffer) - 3)
            if not fill(len(buffer) + 1):
                if buffer.strip():
                    raise ValueError("the archive ends inside a record")
                return
        lines = buffer[:end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {lines[0][:80]!r}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields.pop("Content-Length"))
        if not fill(end + 4 + size + 4):
            raise ValueError("the archive ends inside a record")
        block = bytes(buffer[end + 4 : end + 4 + size])
        del buffer[: end + 4 + size + 4]
        yield Record(fields, block)


def inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Content of a gzip file that arrives in pieces, whether of one member or of many."""
    inflater = zlib.decompressobj(GZIP)
    for chunk in chunks:
        while chunk:
            piece = inflater.decompress(chunk, CHUNK)
            if piece:
                yield piece
            if inflater.eof:
                chunk, inflater = inflater.unused_data, zlib.decompressobj(GZIP)
            else:
                chunk = inflater.unconsumed_tail


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path that any executor can reach, and the path in it."""
    return fs.FileSystem.from_uri(path)


def _chunks(stream) -> Iterator[bytes]:
    while chunk := stream.read(CHUNK):
        yield chunk


def write_stream(records: Iterable[Record], path: str) -> None:
    """Write the records as one gzip stream, as a crawler would."""
    system, place = _open(path)
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
    with system.open_output_stream(place, compression=None) as out:
        for record in records:
            out.write(packer.compress(record.encoded()))
        out.write(packer.flush())


def normalize(source: str, target: str) -> None:
    """Rewrite an archive with one member per record, and its index as ``target`` + ``.idx``."""
    system, place = _open(source)
    offset = 0
    with (
        system.open_input_stream(place, compression=None) as stream,
        system.open_output_stream(_open(target)[1], compression=None) as out,
        system.open_output_stream(_open(f"{target}.idx")[1], compression=None) as index,
    ):
        for record in read_records(inflate(_chunks(stream))):
            member = gzip_member(record.encoded())
            out.write(member)
            index.write(f"{offset} {len(member)} {record.fields['WARC-Record-ID']}\n".encode())
            offset += len(member)


def read_index(target: str) -> list[tuple[int, int, str]]:
    """Offset, length and record id of every member of a normalised archive."""
    system, place = _open(f"{target}.idx")
    with system.open_input_stream(place, compression=None) as stream:
        lines = stream.read().decode().splitlines()
    return [(int(offset), int(size), name) for offset, size, name in (line.split(" ", 2) for line in lines)]


def read_indexed(target: str) -> Iterator[Record]:
    """Records of a normalised archive, each read and inflated by its index entry alone."""
    system, place = _open(target)
    with system.open_input_file(place) as archive:
        for offset, size, _ in read_index(target):
            archive.seek(offset)
            yield next(read_records(inflate([archive.read(size)])))


def _page_of(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return None if number == "None" else int(number)


def describe(record: Record) -> dict:
    """What a record says about its page; a response's payload is held against its digest."""
    head, payload = record.block.split(b"\r\n\r\n", 1)
    digest = record.fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind, original = record.fields["WARC-Type"], record.fields.get("WARC-Refers-To")
    if kind == "response" and sha1_base32(payload) != digest:
        raise ValueError(f"{record.fields['WARC-Record-ID']}: the payload does not fit its digest")
    return {
        "page_id": _page_of(record.fields["WARC-Record-ID"]),
        "payload_bytes": int(head.rsplit(b"Content-Length: ", 1)[1]),
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": _page_of(original) if original else None,
    }


def with_originals(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of equal payloads the smallest page_id, or null for that page itself.

    Pages whose payload is certainly unique or too small for a revisit do not take part in the
    shuffle. A revisit needs no payload to be written, but its length and digest come from it.
    """
    keyed = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    keyed = keyed.withColumn("sha", F.sha1("payload"))
    work = WorkFolder(pages.sparkSession, "payload-keys")
    keys = work.keep(keyed.where(F.octet_length("payload") >= min_revisit_bytes).select("sha", "page_id"))
    may_repeat = repeated_key_test(keys.select("sha"))
    marked = keyed.withColumn(
        "repeated", may_repeat(F.col("sha")) & (F.octet_length("payload") >= min_revisit_bytes)
    )
    first = work.keep(keys.where(may_repeat(F.col("sha"))).groupBy("sha").agg(F.min("page_id").alias("first")))
    repeated = marked.where("repeated").join(first, "sha")
    columns = ["page_id", "url", "payload"]
    return (
        marked.where(~F.col("repeated"))
        .select(*columns, F.lit(None).cast("long").alias("refers_to"))
        .union(repeated.select(*columns, F.when(F.col("first") != F.col("page_id"), F.col("first"))))
    )


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page into gzip streams under ``folder``; returns their paths.

    Each attempt of a task writes files of its own, and only those of attempts that succeeded are
    returned, so a lost executor leaves no half archive in the result.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for row in rows:
            left = ARCHIVE_BYTES

            def records(row=row):
                nonlocal left
                while row is not None:
                    yield page_record(row.page_id, row.url, row.payload, row.refers_to, date)
                    left -= len(row.payload)
                    row = next(rows, None) if left > 0 else None

            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            write_stream(records(), path)
            yield pd.DataFrame({"path": [path]})

    # As text, ids stay exact beside null ones.
    named = with_originals(pages, min_revisit_bytes).withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return named.mapInPandas(write, "path string")


def normalize_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise archives (column ``path``) into ``folder``, one task each; returns the new paths."""

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                normalize(path, target)
                yield pd.DataFrame({"path": [target]})

    return archives.mapInPandas(rewrite, "path string")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives: page, payload size and digest, type, original."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows = pd.DataFrame([describe(record) for record in read_indexed(path)])
                yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.mapInPandas(read, RECORDS)


def archive_pages(pages: DataFrame, min_revisit_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write pages to WARC files, normalise the files and return what they hold, one row per page.

    ``pages`` has page_id, url and html; a null html is an empty payload. Of pages with equal payloads of
    at least ``min_revisit_bytes`` bytes, the one with the smallest id holds the payload and the others
    refer to it. A page with a null id always holds its payload, and so do all rows that share the smallest id.
    The normalised archives and their indexes stay in the shared folder.
    """
    spark: SparkSession = pages.sparkSession
    work = WorkFolder(spark, "warc")
    streams, archives = work.new_folder(), work.new_folder()
    written = work.keep(write_archives(pages, streams, date, min_revisit_bytes))
    normalized = work.keep(normalize_archives(_one_task_each(written), archives))
    work.remove(streams)
    return read_archives(_one_task_each(normalized))


def _one_task_each(paths: DataFrame) -> DataFrame:
    """Deal the rows out one by one; there are few, each standing for much work."""
    return paths.repartition(max(1, paths.count()))
