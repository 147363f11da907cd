"""Web archives: writing, normalising to one gzip member per record, reading back.

Spark writes each archive as one gzip stream, as crawlers that compress whole
files do.  Such a file can only be read from its start.  The normaliser inflates
it once, rewrites every record as a gzip member of its own and notes each
member's place in an index beside the archive, so readers can fetch single records.

Pages with equal payloads are stored once; the others are revisit records that
refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.storage import new_folder, stored

_CHUNK = 1 << 20
_RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, url string, payload string")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: each 5 hex digits become 4 letters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*parts: tuple[str, Column]) -> Column:
    """Header lines; those with a null value are left out."""
    return F.concat_ws("", *[F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
                             for name, value in parts])


def records(pages: DataFrame, date: str) -> DataFrame:
    """Column ``value``: each page's record, without the blank lines that end it."""
    payload = F.coalesce("html", F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.octet_length(payload))), F.lit("\r\n"))
    first = F.col("refers_to").isNull()
    block = F.when(first, F.concat(http, payload)).otherwise(http)
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    head = _lines(
        ("WARC-Type", F.when(first, "response").otherwise("revisit")),
        ("WARC-Record-ID", F.coalesce(name(F.col("page_id")), F.lit("<urn:page:>"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(~first, _REVISIT)), ("WARC-Refers-To", name(F.col("refers_to"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block)))
    return pages.select(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), block).alias("value"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z", per_file: int = 20_000) -> None:
    """Write ``pages`` as archives of one gzip stream each, ``per_file`` records at most.

    Of equal payloads of ``least_bytes`` or more, the page with the smallest id is stored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    payload = F.coalesce("html", F.lit(""))
    keys = stored(pages.where(F.octet_length(payload) >= least_bytes)
                  .select("page_id", F.sha1(payload).alias("sha")), "digests")
    first = keys.groupBy("sha").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    again = (keys.join(first.where("n > 1"), "sha").where("page_id != refers_to")
             .select("page_id", "sha", "refers_to").distinct())
    own = F.when(F.sha1(payload) == F.col("sha"), F.col("refers_to"))  # ids may repeat
    marked = (pages.join(again, "page_id", "left").withColumn("refers_to", own)
              .withColumn("digest", base32_sha1(payload)).drop("sha"))
    (records(marked, date).write.option("compression", "gzip").option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", per_file).text(folder))


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Spark names local files ``file:/x``, Arrow ``file:///x``."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return pyarrow.fs.FileSystem.from_uri(path)


def _inflated(stream) -> Iterator[bytes]:
    """The content of a gzip stream in pieces, also of several members in a row."""
    inflate = zlib.decompressobj(wbits=31)
    while data := stream.read(_CHUNK):
        while data:
            piece = inflate.decompress(data, _CHUNK)
            if piece:
                yield piece
            data = inflate.unconsumed_tail
            if inflate.eof:
                data, inflate = inflate.unused_data, zlib.decompressobj(wbits=31)


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, with the blank lines that end them."""
    held = bytearray()

    def more() -> bool:
        piece = next(pieces, b"")
        held.extend(piece)
        return bool(piece)

    while held or more():
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more():
                raise ValueError("the archive ends within a record's header")
        length = int(_fields(bytes(held[:end]))["content-length"])
        size = end + 4 + length + 4
        while len(held) < size:
            if not more():
                raise ValueError("the archive ends within a record")
        yield bytes(held[:size])
        del held[:size]


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def _normalised(target: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                source, place = _open(path)
                shared, folder = _open(target)
                shared.create_dir(folder, recursive=True)
                # A task that runs again writes files of its own; only reported ones are read.
                name, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                index = []
                with source.open_input_stream(place, compression=None) as stream, \
                        shared.open_output_stream(name, compression=None) as out:
                    for record in split_records(_inflated(stream)):
                        member = gzip.compress(record, 6, mtime=0)
                        out.write(member)
                        index.append(f"{at} {len(member)}\n")
                        at += len(member)
                with shared.open_output_stream(name + ".idx", compression=None) as out:
                    out.write("".join(index).encode())
                yield pd.DataFrame({"archive": [name], "records": [len(index)], "bytes": [at]})
    return run


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite each archive below ``source`` with one gzip member per record.

    Returns ``archive`` (its new path), ``records`` and ``bytes``.  Beside each archive lies an
    index ``<archive>.idx`` with the offset and length of every member.
    """
    paths = spark.read.format("binaryFile").load(source).where("length > 0").select("path")
    return stored(paths.repartition(max(1, paths.count())).mapInPandas(
        _normalised(target), "archive string, records long, bytes long"), "archives")


def parse_record(record: bytes) -> tuple:
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(x[10:-1]) if len(x := fields.get(name, "")) > 11 else None
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
    return (page("warc-record-id"), int(_fields(http)["content-length"]), digest,
            fields["warc-type"], page("warc-refers-to"), fields.get("warc-target-uri"),
            None if revisit else payload.decode("utf-8"))


def _read(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared, _ = _open(root)
        for archive in (x for batch in batches for x in batch["archive"]):
            with shared.open_input_stream(archive + ".idx", compression=None) as file:
                index = [tuple(map(int, x.split())) for x in file.read().splitlines()]
            with shared.open_input_file(archive) as file:
                for start in range(0, len(index), 500):
                    rows = [parse_record(gzip.decompress(file.read_at(length, at)))
                            for at, length in index[start:start + 500]]
                    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORD.split(", ")])
                    yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})
    return run


def read_archives(archives: DataFrame, root: str) -> DataFrame:
    """The records of normalised archives, each fetched by its place in the index.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also for revisits,
    whose own ``payload`` is null.  A payload that does not match its digest raises.
    """
    return archives.select("archive").repartition(max(1, archives.count())).mapInPandas(_read(root), _RECORD)


def archive_round_trip(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives, normalise these and read every record back.

    A null ``html`` is an empty payload; a null ``url`` leaves its header out.  A page without id
    is stored but never referred to by others with an id.  Repeated rows are stored
    alike.  Other columns of ``pages`` are ignored.
    """
    spark = pages.sparkSession
    whole, single = new_folder(spark, "warc-streams"), new_folder(spark, "warc")
    write_archives(pages, whole, least_bytes)
    return read_archives(normalise_archives(spark, whole, single), single).drop("payload")
