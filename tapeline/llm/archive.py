"""A content-addressed web archive: payloads once, record headers for each page.

Two tables make up an archive.  ``payloads`` has the bytes of each distinct
payload under its SHA-256 digest.  ``headers`` has the exact WARC header block
of every record.  A join on the digest gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.session import new_work_dir
from tapeline.sources.tables import read_table

#: Payloads below this size are never replaced by a reference.
LEAST_BYTES = 100


def _header(*lines: tuple[str, Column]) -> Column:
    """A header block; a line without a value is left out."""
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in lines]), F.lit("\r\n\r\n"))


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", body: str = "html") -> str:
    """Write a WARC record for every page below ``folder``, which must be new.

    Of pages with equal payloads of ``LEAST_BYTES`` or more, the one with the
    smallest id is the response and the others are revisits of it.  A null
    body is an empty payload; line ends in an address are percent-encoded and
    a null address is left out.  Repeated rows get a record each.
    """
    payload = F.coalesce(pages[body].cast("binary"), F.lit("").cast("binary"))
    records = pages.select(pages[page_id].alias("page"), pages[url].alias("url"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    firsts = records.groupBy("digest").agg(F.min("page").alias("first"))
    joined = records.join(firsts, "digest")
    revisit = (F.col("size") >= LEAST_BYTES) & (F.col("page") != F.col("first"))
    address = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    header = _header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _urn(F.col("page"))),
        ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, _urn(F.col("first")))),
        ("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("size").cast("string"))),
    )
    joined.select("digest", header.alias("header")).write.parquet(f"{folder}/headers")
    stored = pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
    stored.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")
    return folder


def _field(name: str) -> Column:
    """Value of a header line, null if it has none."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive with their payloads, checked against the digests.

    ``record`` is the whole WARC record.  A payload that doesn't have the
    digest it is stored under raises an error.
    """
    page = lambda name: F.regexp_extract(_field(name), "<urn:page:(.*)>", 1).cast("long")
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.octet_length("payload").cast("long"))
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload", F.coalesce(checked, F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("long")).alias("payload_bytes"))
    records = spark.read.parquet(f"{folder}/headers").join(payloads, "digest")
    own = F.when(_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit("").cast("binary"))
    return records.select(
        page("WARC-Record-ID").alias("page_id"), _field("WARC-Target-URI").alias("url"), "payload_bytes",
        F.substring_index(_field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        _field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"), "payload",
        F.concat(F.col("header").cast("binary"), own, F.lit("\r\n\r\n").cast("binary")).alias("record"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to an archive and list its records as read back."""
    pages = read_table(spark, folder, "pages")
    return read_archive(spark, write_archive(pages, new_work_dir(spark, "archive"))).drop("payload", "record", "url")
