"""A content-addressed archive of web pages as WARC records.

Payload bytes are stored once, under their SHA-256 digest.  The exact header of
every record is kept in a table of its own with the digest of its payload, so
any number of records can share one payload.  Joining the two gives back the
original records, byte for byte.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import stored
from starmart.session import new_run_dir

_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hex_text: Column) -> Column:
    """40 hexadecimal digits in base 32, as WARC headers write a SHA-1 digest."""
    parts = [F.lpad(F.conv(F.substring(hex_text, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _payload(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``url`` with the page's bytes and their address."""
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    return pages.select("page_id", "url", html.alias("payload"), F.unhex(F.sha2(html, 256)).alias("address"))


def _header(date: str) -> Column:
    """The record's header lines and those of its HTTP response, up to where the payload starts."""
    def line(name: str, *value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))

    def page(id_column: str) -> Column:
        return F.concat(F.lit("<page:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.lit(">"))

    size = F.col("size").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", size), F.lit("\r\n"))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    block = F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("size"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", page("page_id")), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        F.when(F.col("revisit"), F.concat(line("WARC-Profile", F.lit(_SAME_PAYLOAD)),
                                          line("WARC-Refers-To", page("first_id")))).otherwise(""),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", block.cast("string")), F.lit("\r\n"), http).cast("binary")


def write_archive(pages: DataFrame, folder: str, date: str, revisits_from: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Of records with equal payloads of ``revisits_from`` bytes or more, that with
    the smallest ``page_id`` is the response and the others revisit it; smaller
    payloads are stored once too, but all their records are responses.  A null
    page is empty, a null url is left out.  Rows without a ``page_id`` come last
    in their group; a repeated row gets a record of its own, which revisits the first.
    ``date`` is the time of the records, such as ``2026-03-01T00:00:00Z``.
    """
    records = stored(
        _payload(pages).select("page_id", "url", "address", F.octet_length("payload").alias("size"),
                               base32(F.sha1("payload")).alias("digest"), F.monotonically_increasing_id().alias("row")),
        "page-digests")
    first = F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "row")).alias("first")
    groups = records.groupBy("address").agg(first, F.count(F.lit(1)).alias("n"))
    shared = stored(groups.where("n > 1").select("address", "first"), "shared-payloads")
    placed = records.join(shared, "address", "left").withColumns({
        "later": F.coalesce(F.col("row") != F.col("first.row"), F.lit(False)), "first_id": F.col("first.page_id")})
    headed = placed.withColumn("revisit", F.col("later") & (F.col("size") >= revisits_from))
    headed.select("address", _header(date).alias("header")).write.parquet(f"{folder}/headers")

    # the pages behind the first records; of a repeated row one copy is left by the grouping
    key = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("id")
    firsts = placed.where("not later").select("address", key)
    (_payload(pages).select("address", key, "payload").join(firsts.hint("shuffle_hash"), ["address", "id"], "left_semi")
     .groupBy("address", "id").agg(F.first("payload").alias("payload"))
     .select("address", "payload").write.parquet(f"{folder}/payloads"))


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads; reading one whose bytes don't have its digest is an error."""
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.hex("address"))).cast("binary")
    return spark.read.parquet(f"{folder}/payloads").withColumn("payload", F.when(
        F.unhex(F.sha2("payload", 256)) == F.col("address"), F.col("payload")).otherwise(damaged))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: what its header says, and size and digest of its full payload.

    Payloads are checked and measured once each, then joined with their records.
    """
    text = F.decode("header", "UTF-8")

    def named(pattern: str) -> Column:
        return F.regexp_extract(text, rf"(?md)^{pattern}\r$", 1)

    headers = spark.read.parquet(f"{folder}/headers").select(
        "address", F.nullif(named("WARC-Record-ID: <page:(.*)>"), F.lit("")).cast("long").alias("page_id"),
        named("WARC-Type: (.*)").alias("record_type"),
        F.nullif(named("WARC-Refers-To: <page:(.*)>"), F.lit("")).cast("long").alias("refers_to"))
    measured = stored(_payloads(spark, folder).select(
        "address", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32(F.sha1("payload")).alias("payload_digest")), "payload-sizes")
    return headers.join(measured, "address").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records as a WARC file holds them (``record``), and the ``payload`` each stands for.

    A revisit record has no payload of its own; ``payload`` is that of the record it revisits.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    revisit = F.decode("header", "UTF-8").startswith("WARC/1.1\r\nWARC-Type: revisit\r\n")
    own = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    return headers.join(_payloads(spark, folder), "address").select(
        F.concat("header", own, F.lit(b"\r\n\r\n")).alias("record"), "payload")


def export_warc(spark: SparkSession, folder: str, to: str) -> DataFrame:
    """Write the archive as gzipped WARC files, one per task, and return their paths and record counts.

    ``to`` is a folder that all executors share, as a path or URI that pyarrow can open.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(to)
        path, out, n = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0
        for rows in batches:
            if out is None and len(rows):
                store.create_dir(root)
                out = store.open_output_stream(path, compression=None)
            for record in rows["record"]:
                out.write(gzip.compress(record))
                n += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [n]})

    return stored(restore_records(spark, folder).select("record").mapInPandas(write, "path string, records long"),
                  "warc-files")


def archive_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the archive back."""
    folder = new_run_dir(spark, "web-archive")
    write_archive(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"), folder, "2026-01-01T00:00:00Z")
    return read_archive(spark, folder)
