"""Web archives (WARC) without repeated payloads.

The digests of all payloads are grouped first, as small rows: the page with the
smallest id keeps its payload in a response record, every other page with the
same bytes becomes a revisit record that refers to it. Payloads are never shuffled,
but for those that become revisits. Archives are text files written and committed by
Spark, so a lost executor leaves no half-written one. They are not compressed, so every
record can be read on its own and a large file by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.functions.dates import wall_clock
from farebox.llm.screening import screened
from farebox.plans.workspace import job_dir, stored
from farebox.sources.tables import read_table

VERSION = "WARC/1.1\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 20_000
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
          "payload_bytes long, payload binary")


def base32_sha1(column: Column) -> Column:
    """The SHA-1 of a column in base 32: 20 bits, or five hexadecimal digits, give four characters."""
    digest = F.sha1(column)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), _HEX32, _BASE32)


def _name(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))


def _record() -> Column:
    """One record up to its last byte, which the writer adds as the line's end."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    return F.concat(
        F.lit(VERSION), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _name("page_id")),
        line("WARC-Date", F.date_format(wall_clock(F.current_timestamp()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x1f]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", _name("refers_to")), line("WARC-Profile", F.lit(PROFILE))))
        .otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block)), F.lit("\r\n"), block, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) into archives below ``path``.

    Payloads of fewer than ``least_bytes`` bytes always become responses. A null
    page is an empty one. Rows that repeat both page and payload are the same
    record; if it is a response, each of them is. Pages without a page_id are
    responses, as nothing could refer to them.
    """
    html = F.coalesce("html", F.lit(""))
    given = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"),
                         base32_sha1(html).alias("payload_digest"))
    given = given.withColumn("record", F.xxhash64("page_id", "payload_digest"))
    first = (given.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null"))
    key = ["record", "page_id", "payload_digest"]
    revisits = stored(given.select(*key).join(first, "payload_digest")
                      .where(F.col("page_id") != F.col("first")).select(*key, F.col("first").alias("refers_to")).distinct(), "revisits")
    likely, others = screened(given, "record", revisits)
    resolved = likely.join(revisits, key, "left").unionByName(others, allowMissingColumns=True)
    (resolved.select(_record().alias("value")).write.option("lineSep", "\n").option("compression", "none")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _page(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _fields(head: bytes) -> dict[str, str]:
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n") if ":" in x)
    return {k.lower(): v.strip() for k, _, v in lines}


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return (_page(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
            _page(fields.get("warc-refers-to")), fields["warc-payload-digest"].removeprefix("sha1:"),
            int(_fields(http)["content-length"]), None if revisit else payload)


def _complete(record: bytes) -> bool:
    head, gap, block = record.partition(b"\r\n\r\n")
    return bool(gap) and len(block) >= int(_fields(head)["content-length"])


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parse records from the pieces between version lines; a payload may hold such a line itself."""
    open_ = None
    for batch in batches:
        rows = []
        for piece in batch["value"]:
            record = bytes(piece) if open_ is None else open_ + VERSION.encode() + bytes(piece)
            if not record:
                continue
            open_ = None if _complete(record) else record
            if open_ is None:
                rows.append(_parse(record))
        yield pd.DataFrame(rows, columns=[x.split()[0] for x in RECORD.split(", ")], dtype=object)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records below ``path``; those of type revisit have no payload, but its size and digest."""
    pieces = spark.read.schema("value string").option("lineSep", VERSION).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInPandas(_records, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The table ``pages`` written into archives and read back, a row per record."""
    path = job_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
