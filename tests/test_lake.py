"""Lake writes on hand-made rows: alignment, partition-preserving overwrites, sizing and compaction."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import types as T

from ledgerlake.operators.projections import align_to_schema, project_typed, typed_value
from ledgerlake.schemas import TXN_COLUMNS
from ledgerlake.sources import lake, versions

SCHEMA = T.StructType([T.StructField("v", T.StringType()), T.StructField("anomesdia", T.StringType())])


def test_align_fills_gaps_and_drops_extras(spark):
    df = spark.createDataFrame([("B", "x", "p")], "B string, extra string, P string")
    target = T.StructType(
        [T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()), T.StructField("p", T.StringType())]
    )
    out = align_to_schema(df, target, ["p"])
    assert out.columns == ["a", "b", "p"]
    assert tuple(out.first()) == (None, "B", "p")
    with pytest.raises(ValueError):
        align_to_schema(df.drop("P"), target, ["p"])


def test_overwrite_keeps_other_partitions(spark, scratch):
    path = os.path.join(scratch, "lake")
    lake.write_partitioned(spark.createDataFrame([("1", "20240101"), ("2", "20240102")], SCHEMA), path)
    lake.write_partitioned(spark.createDataFrame([("3", "20240102")], SCHEMA), path)
    lake.write_partitioned(spark.createDataFrame([], SCHEMA), path)
    got = sorted(tuple(r) for r in lake.read_lake(spark, path, SCHEMA).collect())
    assert got == [("1", "20240101"), ("3", "20240102")]


def test_file_count_rule():
    assert [lake.file_count(mb) for mb in (1000, 6399, 6400, 100000)] == [1, 1, 2, 31]
    assert lake.file_count(100) == 1


def test_write_sized_round_trip_and_empty(spark, scratch):
    df = spark.createDataFrame([("a", "20240101"), (None, "20240101")], SCHEMA)
    stats = lake.write_sized(df, os.path.join(scratch, "s"), files=3).first()
    assert stats.row_count == 2 and stats.file_count == 3
    assert stats.mean_json_length == (len('{"v":"a","anomesdia":"20240101"}') + len('{"anomesdia":"20240101"}')) / 2
    assert sorted(map(tuple, spark.read.parquet(os.path.join(scratch, "s")).collect()), key=str) == sorted(
        map(tuple, df.collect()), key=str
    )
    empty = lake.write_sized(spark.createDataFrame([], SCHEMA), os.path.join(scratch, "e")).first()
    assert empty.row_count == 0 and empty.mean_json_length is None
    assert not os.path.exists(os.path.join(scratch, "e"))


def _data_files(frame):
    return frame.select("_metadata.file_path").distinct().count()


def test_compaction_keeps_rows_and_sets_file_counts(spark, scratch):
    path = os.path.join(scratch, "lake")
    rows = [(str(i), "2024010" + str(i % 3)) for i in range(300)] + [("none", None)]
    versions.replace_partitions(spark.createDataFrame(rows, SCHEMA).repartition(10), path)
    assert _data_files(spark.read.parquet(f"{path}/rows")) > 4
    stats = {r.anomesdia: (r.row_count, r.file_count) for r in versions.compact_partitions(spark, path, SCHEMA).collect()}
    assert stats == {"20240100": (100, 1), "20240101": (100, 1), "20240102": (100, 1), None: (1, 1)}
    held = versions._held(spark, path)
    assert len(held) == 1 and _data_files(spark.read.parquet(f"{path}/rows/version={next(iter(held))}")) == 4
    assert sorted(map(tuple, versions.read_current(spark, path, SCHEMA).collect()), key=str) == sorted(rows, key=str)


def test_readers_keep_old_rows_until_the_switch(spark, scratch):
    path = os.path.join(scratch, "lake")
    current = lambda: sorted(map(tuple, versions.read_current(spark, path, SCHEMA).collect()), key=str)
    assert current() == []
    old = [("1", "d1"), ("1", "d1"), (None, "d1"), (None, "d1"), ("2", "d2"), ("1", "d3"), ("4", None), ("4", None)]
    versions.replace_partitions(spark.createDataFrame(old, SCHEMA), path)
    stopped = versions.drop_repeats(spark, path, SCHEMA)  # a run that ends here
    assert stopped and current() == sorted(old, key=str)
    versions.switch(spark, path, versions.drop_repeats(spark, path, SCHEMA))
    assert current() == sorted(set(old), key=str)
    assert versions.drop_repeats(spark, path, SCHEMA) is None
    versions.replace_partitions(spark.createDataFrame([("9", "d2")], SCHEMA), path)
    versions.replace_partitions(spark.createDataFrame([], SCHEMA), path)
    assert current() == sorted((set(old) - {("2", "d2")}) | {("9", "d2")}, key=str)


def test_repeats_are_found_without_moving_whole_rows(spark, scratch, monkeypatch):
    path, schema = os.path.join(scratch, "lake"), "text string, amount double, anomesdia string"
    rows = [("long " * 50 + str(i % 90), float(i % 3), f"d{i % 2}") for i in range(180)] + [(None, None, None)] * 2
    versions.replace_partitions(spark.createDataFrame(rows, schema).repartition(4), path)
    staged = []
    monkeypatch.setattr(versions, "stage", lambda df, *_: staged.append(df) or "unread")
    typed = spark.createDataFrame([], schema).schema
    for most in (versions.BROADCAST_ROWS, 0):
        monkeypatch.setattr(versions, "BROADCAST_ROWS", most)
        versions.drop_repeats(spark, path, typed)
        assert sorted(map(tuple, staged[-1].collect()), key=str) == sorted(set(rows), key=str)
    assert "Exchange hashpartitioning" not in staged[0]._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("file_format", "codec"), [("parquet", "gzip"), ("csv", "gzip"), ("json", "gzip"), ("json", "none"), ("csv", "none")])
def test_every_value_survives_every_format(spark, scratch, file_format, codec):
    odd = [None, "", " ", " x\t", "a,b", 'say "hi"', '"', '""', "line\nbreak", "\r", "a\r\nb\n", "\\", "\\n", "ß漢🙂\u00a0", "null", "\ufeffx", "#c", "'"]
    rows = [(a, b) for a in odd for b in odd]
    stats = lake.write_sized(spark.createDataFrame(rows, SCHEMA), f"{scratch}/out", files=3, compression=codec, file_format=file_format).first()
    got = lake.read_sized(spark, f"{scratch}/out", SCHEMA, file_format)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
    assert stats.file_count == 3 == _data_files(spark.read.format("binaryFile").load(f"{scratch}/out"))


def test_insert_into_table_aligns_and_overwrites_only_present_partitions(spark, scratch):
    table = "lake_test.t"
    lake.create_lake_table(spark, table, os.path.join(scratch, "t"), SCHEMA)
    lake.insert_into_table(spark, spark.createDataFrame([("1", "d1"), ("2", "d2")], SCHEMA), table)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    second = spark.createDataFrame([("d2", "3", "junk")], "ANOMESDIA string, V string, extra string")
    lake.insert_into_table(spark, second, table)
    lake.insert_into_table(spark, spark.createDataFrame([("4", "d1")], SCHEMA), table, mode="append")
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("1", "d1"), ("3", "d2"), ("4", "d1")]
    many = spark.createDataFrame([(str(i), f"d{i % 2 + 5}") for i in range(100)], SCHEMA).repartition(7)
    for files in (3, None):
        lake.insert_into_table(spark, many, table, files=files)
        assert _data_files(spark.table(table).where("anomesdia = 'd5'")) == (files or 1)


def test_retention_filter_prunes_partitions(spark, scratch):
    path = os.path.join(scratch, "lake")
    lake.write_partitioned(spark.createDataFrame([("1", "20240530"), ("2", "20240601"), ("3", "20240701")], SCHEMA), path)
    kept = lake.retain_recent(lake.read_lake(spark, path, SCHEMA), "2024-06-30", days=30)
    assert sorted(r.v for r in kept.collect()) == ["2", "3"]
    assert "PartitionFilters: [isnotnull(anomesdia" in kept._jdf.queryExecution().executedPlan().toString()


def test_typed_values_never_fail(spark):
    df = spark.createDataFrame([(v,) for v in ["3.0", "3.7", "-3.7", " 12 ", "NaN", "none", "", None, "9999999999"]], "x string")
    got = [r[0] for r in df.select(typed_value("x", T.IntegerType())).collect()]
    assert got == [3, 3, -3, 12, None, None, None, None, None]
    assert project_typed(spark.createDataFrame([tuple("1" for _ in TXN_COLUMNS)], TXN_COLUMNS)).first().amount == 1.0
