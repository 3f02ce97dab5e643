"""Splitting raw feed lines, checked against a character-by-character reading of the rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from redeemkit.operators import feed
from redeemkit.sources.feed import clean_fields, raw_fields, strip_cr


def brute_split(line: str) -> list:
    """Commas outside double quotes separate fields; a quote toggles being inside quotes."""
    if line.endswith("\r"):
        line = line[:-1]
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
        if ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f if f != "" else None)
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet='a,"\r é', max_size=14), min_size=1, max_size=30))
def test_split_matches_brute_force(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r[0] for r in df.select(clean_fields(raw_fields(strip_cr(F.col("line"))))).collect()]
    assert got == [brute_split(line) for line in lines]


# Made-up feed lines for these tests; broken lines are broken on purpose.
FEED = "file_name string, line_no bigint, ingested_at timestamp, line string"


def test_ingest_takes_each_line_once_from_its_first_delivery(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2021, 1, 2, 1), dt.datetime(2021, 1, 2, 9)
    header = "﻿User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date"
    lines = [header, '1,2,0,"c,1",null,20210101,', "", "bad,line", '1,2,0,3,"a""b",x,y\r', "1,2,3,4,5,6,7,8"]
    rows = [("online_20210101_00000.csv", i + 1, t, line) for t in (t2, t1) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, FEED)
    records, rejects = feed.ingest(df)
    recs = sorted(records.collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in recs] == [2, 5]
    assert all(r["ingested_at"] == t1 for r in recs)
    assert recs[0]["Coupon_id"] == "c,1" and recs[0]["Date"] is None
    assert recs[1]["Discount_rate"] == 'a"b' and recs[1]["Date"] == "y"
    rej = sorted((r["line_no"], r["field_count"], r["reason"]) for r in rejects.collect())
    assert rej == [(4, 2, "too_few_fields"), (6, 8, "too_many_fields")]
    audit = feed.file_audit(df).first()
    assert (audit["deliveries"], audit["lines"], audit["records"], audit["rejects"], audit["empty_lines"]) == (2, 6, 2, 2, 1)
    assert audit["has_bom"] is True and audit["first_ingested_at"] == t1
