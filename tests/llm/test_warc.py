"""The archive against digests worked out in Python and a plain WARC reader."""

import base64
import datetime as dt
import hashlib

from pyspark.sql import functions as F

from carepath.llm import warc

PAGES = [(1, "http://a", "<p>é</p>", "x"), (2, "http://b", "<p>é</p>", "x"), (3, None, None, "x"), (4, "u\r\nX: y", "", "x"),
         (5, "http://c", "only\r\n\r\nhere", "x"), (5, "http://c", "only\r\n\r\nhere", "x"), (6, "http://d", "z" * 100_000, "x")]


def _parse(record: bytes):
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    n = int(fields["Content-Length"])
    assert rest[n:] == b"\r\n\r\n"
    return fields, rest[:n].partition(b"\r\n\r\n")[2]


def test_records_come_back(spark, scratch):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string, address string")
    rows = warc.read_archive(spark, warc.write_archive(df, f"{scratch}/archive")).collect()
    assert sorted(r["record_id"] for r in rows) == [p[0] for p in PAGES]
    html = {p[0]: (p[2] or "").encode() for p in PAGES}
    newest = {h: max(i for i in html if html[i] == h) for h in html.values()}
    for r in rows:
        own = html[r["record_id"]]
        first = newest[own] == r["record_id"]
        fields, payload = _parse(bytes(r["record"]))
        assert r["intact"] and bytes(r["payload"]) == own and payload == (own if first else b"")
        assert r["payload_bytes"] == len(own)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(own).digest()).decode()
        assert fields["WARC-Type"] == r["record_type"] == ("response" if first else "revisit")
        assert r["refers_to"] == (None if first else newest[own])
    stored = spark.read.parquet(f"{scratch}/archive/payloads")
    assert stored.count() == len(newest)


def test_empty_archive(spark, scratch):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archive(spark, warc.write_archive(df, f"{scratch}/archive")).count() == 0


def test_dates_are_in_utc(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(PAGES[:1], "page_id long, url string, html string, address string")
        taken = F.to_timestamp(F.lit("2024-01-05 13:36:00"))
        given = warc.read_archive(spark, warc.write_archive(df, f"{scratch}/given", captured_at=taken)).first()["header"]
        now = warc.read_archive(spark, warc.write_archive(df, f"{scratch}/now")).first()["header"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert "WARC-Date: 2024-01-05T18:36:00Z" in given
    date = dt.datetime.fromisoformat(now.split("WARC-Date: ")[1].split("\r\n")[0])
    assert abs((dt.datetime.now(dt.timezone.utc) - date).total_seconds()) < 600
