import math

import pytest
from pyspark.sql import types as T

from quarry.plans.passengers import load_files
from quarry.sources.tables import PASSENGER_TEST_SCHEMA, PASSENGER_TRAIN_SCHEMA, read_csv

TYPES = {"id": T.LongType(), "name": T.StringType(), "age": T.FloatType(), "size": T.IntegerType()}
SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in TYPES.items()])


def test_csv_rows_are_kept_exactly_or_set_aside(spark, tmp_path):
    # Made-up rows: a word for a number, a short row, a long row, a number too large, and odd but sound values.
    text = (
        'id,name,age,size\n1," a, ""b""\nc\r\n ",NaN,3\n2,"",,\n3,,0.1,5\n4,x,old,5\n5,short,1.5\n6,long,1.5,2,9\n7,wide,1,3000000000\n8, é漢 ,1.5,7\n'
    )
    (tmp_path / "in.csv").write_bytes(text.encode())
    rows = read_csv(spark, str(tmp_path / "in.csv"), SCHEMA, str(tmp_path / "bad")).orderBy("id").collect()
    assert [tuple(r) for r in rows[1:]] == [(2, "", None, None), (3, None, pytest.approx(0.1), 5), (8, " é漢 ", 1.5, 7)]
    assert rows[0]["name"] == ' a, "b"\nc\r\n ' and math.isnan(rows[0]["age"])
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert sorted(r["raw"].strip() for r in bad) == ["4,x,old,5", "5,short,1.5", "6,long,1.5,2,9", "7,wide,1,3000000000"]
    assert all('"id":' in r["fields"] for r in bad)


def test_passenger_files(spark, tmp_path):
    # Made-up passengers.
    values = ["3", "Doe, Mr. Jo", "male", "20.5", "0", "0", "A1", "7.25", "", "S"]
    for name, schema, label in (("train", PASSENGER_TRAIN_SCHEMA, ["1"]), ("test", PASSENGER_TEST_SCHEMA, [])):
        lines = [",".join(schema.names)]
        row = [f'"{v}"' if "," in v else v for v in values]
        lines += [",".join(["1", *label, *row]), ",".join(["2", *label, *row[:-1]])]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    both = load_files(spark, str(tmp_path / "train.csv"), str(tmp_path / "test.csv"), str(tmp_path / "bad"))
    assert both.columns == ["dataset", *PASSENGER_TRAIN_SCHEMA.names]
    assert sorted((r["dataset"], r["PassengerId"], r["Survived"], r["Name"], r["Cabin"]) for r in both.collect()) == [
        ("test", 1, None, "Doe, Mr. Jo", None), ("train", 1, 1, "Doe, Mr. Jo", None)
    ]
    assert spark.read.parquet(f"{tmp_path}/bad/*").count() == 2
