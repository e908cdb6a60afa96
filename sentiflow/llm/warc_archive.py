"""A content-addressed web archive: payload bytes once, record headers apart.

Below an archive's folder ``payloads`` holds every distinct payload under its SHA-256
digest and ``headers`` the exact WARC header of every record.  Joining the two gives
the original records back, each payload checked against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Equal payloads from this size on are recorded once, as a response that the others revisit.
REVISIT_BYTES = 1000
_END = "\r\n\r\n"
WARC_DATE = "1970-01-01T00:00:00Z"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _field(header: Column, name: str) -> Column:
    return F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)", 1)


def _page_of(header: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(_field(header, name), "^<urn:page:(.*)>$", 1), F.lit("")).cast("long")


def write_archive(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES, date: str = WARC_DATE) -> None:
    """Write one WARC record for every row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Of equal payloads of at least ``revisit_bytes`` bytes the one with the largest
    page_id is a response and the others revisit it; smaller payloads are responses.
    A null html is an empty payload; a null url gives an empty target; rows that repeat
    a page_id get records of the same kind; null page_ids are never the largest; line
    breaks in a url are percent-encoded; no pages make an archive without records; other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    content = F.sha2(html, 256)
    (pages.select("page_id", content.alias("content"), html.cast("binary").alias("payload"))
     .groupBy("content").agg(F.max("page_id").alias("holder"), F.any_value("payload").alias("payload"))
     .write.parquet(f"{folder}/payloads"))
    holders = pages.sparkSession.read.parquet(f"{folder}/payloads").select("content", "holder")
    records = (pages.select("page_id", "url", content.alias("content"), F.sha1(html).alias("digest"),
                            F.octet_length(html).alias("bytes")).join(holders, "content"))
    revisits = (F.col("bytes") >= revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("holder"))
    target = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisits, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id")), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        target, F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisits, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            _record_id(F.col("holder")))).otherwise(""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.when(revisits, 0).otherwise(F.col("bytes")).cast("string"),
        F.lit("\r\n\r\n"))
    records.select("content", header.alias("header")).write.parquet(f"{folder}/headers")


def _whole_record(header: Column, body: Column) -> Column:
    return F.concat(header.cast("binary"), body, F.lit(_END).cast("binary"))


def _body_of(record: Column) -> Column:
    """The body of a WARC record, cut out by its Content-Length; a record that does not end there is an error."""
    header = F.concat(F.substring_index(record.cast("string"), _END, 1), F.lit(_END))
    size, length = F.octet_length(header), _field(header, "Content-Length").cast("int")
    return F.when(F.substring(record, size + length + 1, F.octet_length(record)) == F.lit(_END).cast("binary"),
                  F.substring(record, size + 1, length)).otherwise(
        F.raise_error(F.concat(F.lit("record with a wrong length: "), header)).cast("binary"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive, one row each; an archive of no pages has none.

    Each ``record`` is put together again as it stands in a WARC file, and read as one.
    Returns with it ``page_id``, ``record_type``, ``refers_to`` (the page_id of the response,
    for revisits), ``payload`` (for revisits that of the response), ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1 of the payload read).  A payload that does not match
    its digest, and a record that does not have the length it states, raise an error.
    """
    found = F.when(F.sha2("payload", 256) == F.col("content"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("content"))).cast("binary"))
    payloads = spark.read.parquet(f"{folder}/payloads").select("content", found.alias("stored"))
    revisit = _field(F.col("header"), "WARC-Type") == "revisit"
    body = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("stored"))
    records = spark.read.parquet(f"{folder}/headers").join(payloads, "content").select(
        "stored", _whole_record(F.col("header"), body).alias("record"))
    header = F.substring_index(F.col("record").cast("string"), _END, 1)
    return (records.select("record", "stored", header.alias("header"), _body_of(F.col("record")).alias("body"))
            .select("record", _page_of(F.col("header"), "WARC-Record-ID").alias("page_id"),
                    _field(F.col("header"), "WARC-Type").alias("record_type"),
                    _page_of(F.col("header"), "WARC-Refers-To").alias("refers_to"),
                    F.when(revisit, F.col("stored")).otherwise(F.col("body")).alias("payload"))
            .select("*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")))


def export_warc(records: DataFrame, folder: str) -> None:
    """Write records from ``read_records`` as WARC files to a new ``folder``, one for each partition."""
    text = F.col("record").cast("string")
    records.select(F.substr(text, F.lit(1), F.length(text) - len(_END))).write.option("lineSep", _END).text(folder)
