"""Archives hold every page once and give all of them back."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import re

from farebox.llm.archives import VERSION, read_archives, write_archives


def _expected(rows: list, least: int = 0) -> list:
    data = [(p, (h or "").encode()) for p, _, h, _ in rows]
    out = []
    for page, payload in data:
        ids = [p for p, x in data if x == payload and p is not None]
        refers = min(ids) if ids and page is not None and len(payload) >= least and page != min(ids) else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((page, len(payload), digest, "response" if refers is None else "revisit", refers,
                    payload if refers is None else None))
    return sorted(out, key=repr)


def test_round_trip(spark, scratch_dir):
    # Made-up pages; some hold text that looks like the start of a record.
    pages = ["<p>é</p>", "<p>é</p>", None, "", f"a\r\n\r\n{VERSION}b", f"{VERSION}{VERSION}", "\n", "x" * 400_000, "\r"]
    rows = [(i, f"http://a.example/{i}\r\nX: y", h, "z") for i, h in enumerate(pages * 2)]
    rows += [(3, "http://a.example/3", "", "z"), (None, None, "<p>é</p>", "z")]
    for least in (0, 5):
        path = os.path.join(scratch_dir, f"archives-{least}")
        write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string").repartition(4),
                       path, least)
        got = read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                                "payload").collect()
        assert sorted(((*r[:5], None if r[5] is None else bytes(r[5])) for r in got), key=repr) == _expected(rows, least)


def test_no_pages(spark, scratch_dir):
    path = os.path.join(scratch_dir, "none")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0


def test_dates_are_utc_and_records_stand_alone(spark, scratch_dir):
    zone, path = spark.conf.get("spark.sql.session.timeZone"), os.path.join(scratch_dir, "warc")
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "a"), (3, "u", "b")], "page_id long, url string, html string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        write_archives(pages, path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = b"".join(open(os.path.join(path, f), "rb").read() for f in os.listdir(path) if f.startswith("part-")).decode()
    dates = [dt.datetime.strptime(x, "%Y-%m-%dT%H:%M:%SZ") for x in re.findall(r"WARC-Date: (\S+)", text)]
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(dates) == 3 and all(abs(now - d) < dt.timedelta(minutes=10) for d in dates)
    assert text.count("WARC/1.1\r\n") == 3 and text.count("WARC-Type: revisit") == 1
