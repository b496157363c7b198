"""WARC archives: a writer for crawled pages and a Spark data source that reads them.

The writer stores each distinct payload once, as a ``response``; other pages with
the same payload become ``revisit`` records that refer to it.  The reader plans one
partition per archive file, takes filters on record type and digest, parses
the headers of a record first and decodes its payload only where asked for.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from postlens.llm.storage import stored

CRLF = "\r\n"
BREAK = CRLF + CRLF  # ends a header block and a record
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload string")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base32, the usual form of WARC digests."""
    digest = F.sha1(data)
    # Five hex digits are four base32 digits; conv counts 0-9A-V where base32 has A-Z2-7.
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _page(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzip-compressed WARC files into the folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest ``page_id`` is the response.  Where a ``page_id`` repeats, each of its payloads counts on
    its own, so every distinct payload is written.  NULL html is an empty payload, a NULL url an
    empty one.  Pages without a ``page_id`` are responses that none refers to.
    """
    html = F.coalesce("html", F.lit(""))
    body = html.cast("binary")
    keys = stored(pages.select("page_id", base32_sha1(body).alias("digest"), F.octet_length(body).alias("size")), "pages")
    first = (keys.where(F.col("size") >= least_bytes).groupBy("digest")
             .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeats = (keys.where(F.col("size") >= least_bytes).join(first, "digest").where("page_id != original")
               .select("page_id", "digest", "original").distinct())

    again = F.col("original").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length(body).cast("string"), F.lit(BREAK))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(html))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"), _line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _page(F.col("page_id"))),
        _line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.concat(_line("WARC-Refers-To", _page(F.col("original"))), _line("WARC-Profile", F.lit(PROFILE))))
        .otherwise(""),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length(block).cast("string")), F.lit(CRLF), block)
    (pages.select("page_id", "url", "html", base32_sha1(body).alias("digest"))
     .join(repeats, ["page_id", "digest"], "left").select(record.alias("value"))
     .write.option("lineSep", BREAK).option("compression", "gzip").text(path))


class ArchiveFile(InputPartition):
    """One archive file to read."""


class WarcReader(DataSourceReader):
    """Reads the records of the archives under ``path``; ``payloads=false`` leaves payloads undecoded."""

    HEADERS = {"record_type": "WARC-Type", "payload_digest": "WARC-Payload-Digest", "record_id": "WARC-Record-ID",
               "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To"}

    def __init__(self, options: dict):
        # Hadoop's name for the scheme; the file library knows it as s3.
        self.path = options["path"].replace("s3a://", "s3://", 1)
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality filters on header columns; Spark applies the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in self.HEADERS:
                self.wanted.append((f.attribute[0], frozenset([f.value] if isinstance(f, EqualTo) else f.value)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        from pyarrow.fs import FileSelector, FileSystem

        files, folder = FileSystem.from_uri(self.path)
        found = files.get_file_info(FileSelector(folder))
        return [ArchiveFile(f.path) for f in found if f.size and not f.base_name.startswith(("_", "."))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        from pyarrow.fs import FileSystem

        files, _ = FileSystem.from_uri(self.path)
        with files.open_input_stream(partition.value, compression=None) as raw:
            yield from self.records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20))

    def records(self, archive: io.BufferedReader) -> Iterator[tuple]:
        """Headers first: a record that a filter rules out is skipped whole."""
        while line := archive.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers = _headers(archive)
            left = int(headers["content-length"])
            row = {column: headers.get(name.lower()) for column, name in self.HEADERS.items()}
            row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
            if any(row[column] not in values for column, values in self.wanted):
                archive.read(left)
                continue
            start = archive.tell()
            archive.readline()  # the status line
            size = int(_headers(archive).get("content-length", 0))
            body = archive.read(left - (archive.tell() - start))
            payload = body.decode("utf-8") if self.payloads and row["record_type"] == "response" else None
            yield (row["record_type"], row["record_id"], row["target_uri"], row["refers_to"], row["payload_digest"],
                   size, payload)


def _headers(archive: io.BufferedReader) -> dict[str, str]:
    found = {}
    while line := archive.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8").partition(":")
        found[name.lower()] = value.strip()
    return found


class WarcSource(DataSource):
    """``spark.read.format("warc").option("payloads", ...).load(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in the folder ``path``.

    Switches on the session's filter push-down for Python data sources.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)


def page_of(record_id: Column) -> Column:
    """The ``page_id`` in a record identifier, NULL if it has none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
