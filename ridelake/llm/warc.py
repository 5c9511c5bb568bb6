"""Web archives: pages written as WARC records, and a Spark data source to read them.

A payload that several pages share is stored once, with the largest page id;
the other pages get a short revisit record that refers to it.
"""

from __future__ import annotations

import io

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition

CRLF = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32: four times ten hex digits as eight."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    sha = F.sha1(payload)
    return F.concat(*[F.translate(F.lpad(F.conv(F.substring(sha, at, 10), 16, 32), 8, "0"), digits, BASE32)
                      for at in (1, 11, 21, 31)])


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   records_per_file: int = 100_000) -> None:
    """Write one record per row of (page_id, url, html) below ``path``, a new folder.

    A NULL html is an empty payload. Of pages with equal payloads the largest
    page_id is the response; rows that repeat this id are responses too. A NULL
    page_id is written as an empty one and is a response only where no page
    with the payload has an id. ``date`` is the capture time given to all.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("digest", payload_digest(F.encode("html", "UTF-8")))
    # Most payloads occur once; only the others take part in the join.
    shared = (rows.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "first_id"))
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))

    def urn(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK" + CRLF + "Content-Type: text/html; charset=utf-8" + CRLF
                          + "Content-Length: "), F.octet_length("html").cast("string"), F.lit(CRLF * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    uri = F.regexp_replace("url", r"[\x00-\x20]+", "")
    head = F.concat_ws(
        CRLF, F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("first_id"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    # A record ends with two line ends, which the text writer puts after each row.
    (rows.select(F.concat(head, F.lit(CRLF * 2), block).alias("value"))
     .write.option("lineSep", CRLF * 2).option("maxRecordsPerFile", records_per_file).text(path))


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: one row per record of a folder's archives.

    With option ``payload`` set to false, payloads are skipped and come as NULL.
    """

    HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
               "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in self.HEADERS) + ", payload_bytes long, payload binary"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")


class ArchiveFile(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    """Reads each archive file in a task of its own, headers first.

    Equality filters on header columns are decided from the headers alone, and
    the rest of a record that fails them is passed over.
    """

    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.wanted = path, payload, {}

    def pushFilters(self, filters):
        for item in filters:
            header = WarcSource.HEADERS.get(getattr(item, "attribute", ("",))[0])
            if header and isinstance(item, (EqualTo, In)):
                values = {item.value} if isinstance(item, EqualTo) else set(item.value)
                self.wanted[header] = self.wanted.get(header, values) & values
            else:
                yield item

    def partitions(self):
        system, folder = fs.FileSystem.from_uri(self.path)
        files = system.get_file_info(fs.FileSelector(folder, recursive=True))
        return [ArchiveFile(f.path) for f in files if f.is_file and f.base_name[0] not in "._"]

    def read(self, partition):
        if partition is None:  # a folder without files
            return
        system, _ = fs.FileSystem.from_uri(self.path)
        packed = partition.path.endswith(".gz")
        source = (system.open_input_stream(partition.path, compression="gzip") if packed
                  else system.open_input_file(partition.path))
        with io.BufferedReader(source, 1 << 16) as file:
            def skip(n: int) -> None:
                if packed:
                    while n > 0:
                        n -= len(file.read(min(n, 1 << 20))) or n
                else:
                    file.seek(n, io.SEEK_CUR)

            while line := file.readline():
                if not line.strip():
                    continue
                head = _headers(file)
                length = int(head["content-length"])
                if any(head.get(h) not in values for h, values in self.wanted.items()):
                    skip(length)
                    continue
                size = length
                if head.get("content-type", "").startswith("application/http"):
                    start = len(file.readline())
                    http = _headers(file)
                    length -= start + http["size"]
                    size = int(http.get("content-length", length))
                payload = None
                if self.payload and head["warc-type"] != "revisit":
                    payload = file.read(length)
                else:
                    skip(length)
                yield (*[head.get(h) for h in WarcSource.HEADERS.values()], size, payload)


def _headers(file) -> dict:
    """Header fields up to the empty line, names in lower case, and their size in bytes."""
    found = {"size": 0}
    while line := file.readline():
        found["size"] += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records below a folder; filters on their headers are pushed into the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload)).load(path)
