"""The feature table from six text files equals the one from Parquet."""

import csv
import os

import pandas as pd
from pyspark.sql import functions as F

from compare import data_dir, normalise
from encore.plans import jobs
from encore.sources import csv as csv_io


def test_features_from_text_equal_those_from_parquet(spark, scratch):
    for name in jobs.INPUTS:
        table = pd.read_parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        encoding = "utf-8"
        if name == "accounts":
            encoding = "latin-1"
            # Made up for the test: a quoted line break, and a column that no schema declares.
            table["shipping_city"] = 'Jos\xe9, "the"\ncity'
            table["amount_pledged"] = table["amount_donated_lifetime"]
        if name == "zipcodes":
            table = table.sort_values("row_id").drop(columns="row_id")
        table.columns = [{"set_no": "set", "lon": "long"}.get(c, c.replace("_", ".")) for c in table.columns]
        table.to_csv(os.path.join(scratch, f"{name}.csv"), index=False, encoding=encoding, errors="replace")
    got = jobs.feature_table_from_csv(spark, scratch)
    expected = jobs.feature_table(spark, data_dir("sf0.001"))
    assert got.where(~F.col("amount_pledged").eqNullSafe(F.col("amount_donated_lifetime"))).count() == 0
    got = got.drop("amount_pledged")
    assert got.dtypes == expected.dtypes
    assert normalise([tuple(r) for r in got.collect()]) == normalise([tuple(r) for r in expected.collect()])


def test_ids_keep_spaces_and_line_breaks(spark, scratch):
    rows = [(" a ", 1), ("b\nc", 2), ("007", 3), ('"q"', 4)]
    path = csv_io.write_features_csv(spark.createDataFrame(rows, "account_id string, n int"), os.path.join(scratch, "t"))
    assert sorted(tuple(r) for r in csv_io.read_features_csv(spark, path).collect()) == sorted(rows)


def test_types_from_values(spark):
    rows = [("1", "x", "True", None, "NA"), ("NA", "2", "false", "", "3.5")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    found = csv_io.infer_types(df, df.columns)
    assert found == {"a": "double", "b": "string", "c": "boolean", "d": "double", "e": "double"}


def _made_up_records(n):
    """Fields with quotes, commas and line breaks, some of them very long."""
    for i in range(n):
        broken = "\n".join(["x" * (i % 13)] * (1 + i % 4))
        yield f"{i:05d}", [broken, f'say "{i}",\r\nplease', "", "plain", "\xe9\n\n\xe9" * (300 if i % 97 == 0 else 1)][i % 5], str(i % 3)


def test_quoted_line_breaks_across_splits(spark, scratch):
    """Many tasks read one file and find the records of a single reader."""
    rows = list(_made_up_records(3000))
    for part, end in (("a", "\n"), ("b", "\r\n")):
        with open(os.path.join(scratch, f"{part}.csv"), "w", encoding="latin-1", newline="") as out:
            writer = csv.writer(out, lineterminator=end)
            writer.writerow(["id", "free.text", "n"])
            writer.writerows((part + i, t, n) for i, t, n in rows)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = csv_io.read_raw_csv(spark, scratch, encoding="ISO-8859-1", multi_line=True)
        assert got.columns == ["id", "free.text", "n"] and got.rdd.getNumPartitions() > 20
        assert sorted((r[0], r[1] or "", r[2]) for r in got.collect()) == sorted((part + i, t, n) for part in "ab" for i, t, n in rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
