import datetime
import os

import pytest
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.session import broadcast_if_small, value_bytes
from encore.sources import csv as csv_io
from encore.sources.schemas import NULL_TOKENS
from encore.sources.tables import ingest, read_table


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_zip(spark):
    values = [" 94110-1234", "941101234", "CA 94110", "K4M 2B7", "2139", "941", None, "02139"]
    assert _one(spark, C.clean_zip, values) == ["94110", "94110", "94110", None, None, None, None, "02139"]


def test_parse_number(spark):
    values = ["2.0", " 3", "GA", "9d", "Comp", "", "inf", "NaN", None, "1e2", "-4", "2f"]
    assert _one(spark, C.parse_number, values) == [2.0, 3.0, None, None, None, None, None, None, None, 100.0, -4.0, None]


def test_season_start_year(spark):
    values = ["2013-2014", "2013-14", "TBD", None, "201", "abcd-2014"]
    assert _one(spark, C.season_start_year, values) == [2013, 2013, None, None, 201, None]


def test_yes_flag_does_not_trim(spark):
    values = ["yes", "YES", " yes", "yes ", "no", None]
    assert _one(spark, C.yes_flag, values) == [1, 1, 0, 0, 0, 0]


def test_match_flag_nulls_do_not_match(spark):
    df = spark.createDataFrame([("1", "1"), ("1", "2"), (None, None), ("1", None)], "a string, b string")
    assert [r[0] for r in df.select(C.match_flag("a", "b")).collect()] == [1, 0, 0, 0]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1, 2), (1, 0), (1, None)], "a int, b int")
    assert [r[0] for r in df.select(C.safe_ratio("a", "b")).collect()] == [0.5, 0.0, 0.0]


def test_ingest_maps_every_token_and_nan(spark):
    rows = [(t, float("nan"), 1) for t in NULL_TOKENS] + [(" NA", 1.5, 2), ("na", None, 3)]
    df = spark.createDataFrame(rows, "account_id string, label double, extra int").withColumnRenamed("label", "x")
    df = df.withColumn("label", F.col("extra"))
    out = ingest(df, "train").collect()
    assert all(r.account_id is None for r in out[: len(NULL_TOKENS)])
    assert [r.x for r in out] == [None] * len(NULL_TOKENS) + [1.5, None]
    assert [r.account_id for r in out[len(NULL_TOKENS) :]] == [" NA", "na"]


def test_ingest_requires_columns(spark):
    with pytest.raises(ValueError):
        ingest(spark.createDataFrame([("a",)], "account_id string"), "train")


def test_read_csv_cases(spark, scratch):
    path = os.path.join(scratch, "account.csv")
    # Made-up rows for the test: Latin-1 text, dotted headers, quoted fields.
    text = (
        "Account.ID,shipping.zip.code,billing.zip.code,shipping.city,first.donated,amount.donated.2013\n"
        '001a,02139,NA,"Jos\xe9, ""the"" city\nsecond line",3/7/1998 0:00,12.5\n'
        "001B,N/A,null,,1998-03-07,NaN\n"
        "001c,,94110,x,junk,\n"
    )
    with open(path, "wb") as f:
        f.write(text.encode("latin-1"))
    df = read_table(spark, path, "accounts", fmt="csv", encoding="ISO-8859-1", multi_line=True)
    rows = df.orderBy("account_id").collect()
    assert df.columns[:4] == ["account_id", "shipping_zip_code", "billing_zip_code", "shipping_city"]
    assert [r.account_id for r in rows] == ["001B", "001a", "001c"]
    a = rows[1]
    assert a.shipping_zip_code == "02139" and a.billing_zip_code is None
    assert a.shipping_city == 'Jos\xe9, "the" city\nsecond line'
    assert a.first_donated == datetime.datetime(1998, 3, 7)
    assert a.amount_donated_2013 == 12.5
    b = rows[0]
    assert b.shipping_zip_code is None and b.billing_zip_code is None and b.shipping_city is None
    assert b.first_donated == datetime.datetime(1998, 3, 7) and b.amount_donated_2013 is None
    c = rows[2]
    assert c.shipping_zip_code is None and c.first_donated is None
    assert dict(df.dtypes)["first_donated"] == "timestamp_ntz"


def test_header_only_csv(spark, scratch):
    path = os.path.join(scratch, "train.csv")
    with open(path, "w") as f:
        f.write("account.id,label\n")
    df = read_table(spark, path, "train", fmt="csv")
    assert df.count() == 0 and df.columns == ["account_id", "label"]


def test_features_csv_round_trip(spark, scratch):
    rows = [("007", 1, 0.1 + 0.2, 3), ("AbC", 0, 1e-300, 2_000_000_000_000)]
    df = spark.createDataFrame(rows, "account_id string, label int, share double, n bigint")
    out = os.path.join(scratch, "features")
    csv_io.write_features_csv(df, out)
    back = csv_io.read_features_csv(spark, out)
    assert back.columns == df.columns
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted(rows)


def test_postal_csv_gets_file_positions(spark, scratch):
    path = os.path.join(scratch, "zipcodes.csv")
    # Made-up postal rows; the repeated code's first row must win.
    lines = ["Zipcode,ZipCodeType,City,State,LocationType,Lat,Long,Location,Decommisioned"]
    for i in range(2000):
        lines.append(f"{10000 + i % 700:05d},STANDARD,CITY{i},ST,PRIMARY,1.0,2.0,NA-US-ST-CITY{i},false")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_table(spark, path, "zipcodes", fmt="csv")
        rows = df.select("row_id", "city").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert df.columns[:3] == ["row_id", "zipcode", "zipcodetype"] and "lon" in df.columns
    assert sorted((r.row_id, r.city) for r in rows) == [(i + 1, f"CITY{i}") for i in range(2000)]
    from encore.operators.summaries import zip_dimension

    first = {r.zip_clean: r.city for r in zip_dimension(df).collect()}
    assert first["10000"] == "CITY0" and first["10699"] == "CITY699"


def test_only_small_tables_are_broadcast(spark):
    table = spark.range(100).selectExpr("id", "repeat('x', 50) as `long.text`", "cast(null as string) as nothing")
    size = value_bytes(table)
    assert 5000 < size < 9000
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(broadcast_if_small(table, size)) and not hinted(broadcast_if_small(table, size - 1))
    assert hinted(broadcast_if_small(table.limit(0), 0))
