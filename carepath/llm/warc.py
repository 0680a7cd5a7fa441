"""A content-addressed web archive.

``payloads`` holds every distinct payload once, under its SHA-256 address;
``records`` holds the exact WARC and HTTP headers of every record and the
address of its payload. Joining the two gives the original WARC records back.
Among records with equal payloads the one with the largest id is the
``response``; the others are ``revisit`` records that refer to it.

NULL payloads count as empty; a NULL URI leaves the target line out, and line
breaks in one are percent-encoded. Rows that repeat a record id with the same
payload are one record written as often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.sources.workspace import materialize

CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1. Spark converts 40 bits at a time to base 32,
    whose digits 0-9A-V are then renamed to A-Z2-7."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _headers() -> Column:
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=UTF-8{CRLF}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(CRLF * 2))
    revisit = F.col("record_type") == "revisit"
    uri = F.replace(F.replace(F.col("uri"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    block = F.length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    urn = lambda c: F.concat(F.lit("<urn:record:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    return F.concat(F.concat_ws(
        CRLF, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: "), urn("record_id")),
        F.concat(F.lit("WARC-Date: "), "captured_at"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("response_id"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), block.cast("string"))), F.lit(CRLF * 2), http)


def write_archive(pages: DataFrame, path: str, record_id: str = "page_id", uri: str = "url",
                  payload: str = "html", captured_at: Column | None = None) -> str:
    """Write ``pages`` as an archive under ``path`` and return ``path``. Only
    ids and addresses are shuffled; payloads go straight from the source to the
    store unless their repeated addresses are too many to broadcast."""
    when = F.lit(None) if captured_at is None else captured_at
    body = F.coalesce(F.col(payload).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(record_id).alias("record_id"), F.col(uri).alias("uri"), body.alias("payload"),
                        F.date_format(F.to_utc_timestamp(F.coalesce(when, F.current_timestamp()), F.current_timezone()),
                                      "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"))
    addressed = rows.withColumn("address", F.sha2("payload", 256))
    keys = materialize(addressed.select(
        "record_id", "uri", "captured_at", "address", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest")), "warc")
    newest = keys.groupBy("address").agg(F.max("record_id").alias("response_id"), F.count(F.lit(1)).alias("n"))
    repeated = materialize(newest.where("n > 1").select("address", "response_id"), "warc")
    is_response = F.isnull("r.address") | F.col("record_id").eqNullSafe(F.col("response_id"))

    typed = (keys.alias("k").join(repeated.alias("r"), "address", "left")
             .withColumn("record_type", F.when(is_response, "response").otherwise("revisit")))
    typed.select("address", _headers().alias("header")).write.parquet(f"{path}/records")

    found = addressed.join(repeated.alias("r"), "address", "left")
    once = found.where(F.isnull("r.address")).select("address", "payload")
    shared = (found.where(F.col("r.address").isNotNull() & F.col("record_id").eqNullSafe(F.col("response_id")))
              .select("address", "payload").dropDuplicates(["address"]))
    once.write.option("compression", "zstd").parquet(f"{path}/payloads")
    shared.write.mode("append").option("compression", "zstd").parquet(f"{path}/payloads")
    return path


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: header, payload, the original ``record`` bytes,
    and what header and stored payload say. Payload size and digest are taken
    anew from the stored bytes; ``intact`` tells whether the payload still has
    its address and the digest of the header."""
    stored = spark.read.schema("address string, payload binary").parquet(f"{path}/payloads").select(
        "address", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        (F.sha2("payload", 256) == F.col("address")).alias("_addressed"))
    header = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    number = lambda text: F.when(text != "", text.cast("long"))
    records = spark.read.schema("address string, header string").parquet(f"{path}/records").select(
        "address", "header", number(header("WARC-Record-ID", "<urn:record:(-?[0-9]*)>")).alias("record_id"),
        header("WARC-Type", "([a-z]+)").alias("record_type"),
        number(header("WARC-Refers-To", "<urn:record:(-?[0-9]*)>")).alias("refers_to"),
        header("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("_digest"))
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(stored, "address").select(
        "record_id", "record_type", "refers_to", "header", "payload",
        F.concat(F.col("header").cast("binary"), body, F.lit((CRLF * 2).encode())).alias("record"),
        "payload_bytes", "payload_digest",
        (F.col("_addressed") & (F.col("_digest") == F.col("payload_digest"))).alias("intact"))
