"""Reading and writing files whose values hold everything that text can."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from ledgerlake.sources import files

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])


def _write(folder: str, texts: dict[str, str]) -> str:
    for name, text in texts.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return folder


def _rows(scan) -> dict[str, list[tuple]]:
    found: dict[str, list[tuple]] = {}
    for r in scan.rows.collect():
        found.setdefault(files.unquote(r.file_path).rpartition("/")[2], []).append((r.a, r.b))
    return found


def test_files_of_any_shape_load_together(spark, scratch):
    folder = _write(
        scratch,
        {
            "plain.csv": 'a,b\n1, x \n,""\n',
            "day=1/extra 100%+[1].csv": 'note,B,A\n"one, ""two""\nthree",y,2\n"\n\n",,"li\r\nne"\n',
            "windows.csv": "A,b\r\n3,z\r\n",
            "quoted.csv": '"b","a"\n"q","4"\n',
            "lacking.csv": "b,c\n5,6\n",
            "other.csv": "x,y\n7,a\n",
            "header.csv": "a,b\n",
            "empty.csv": "",
            "last.csv": 'b,"no\nte",a\n8,,9',
        },
    )
    scan = files.scan_csv(spark, folder, SCHEMA)
    assert _rows(scan) == {
        "plain.csv": [("1", " x "), (None, "")],
        "extra 100%+[1].csv": [("2", "y"), ("li\r\nne", None)],
        "windows.csv": [("3", "z")],
        "quoted.csv": [("4", "q")],
        "last.csv": [("9", "8")],
    }
    assert [(f.rpartition("/")[2], missing) for f, missing in scan.rejected] == [("lacking.csv", ["a"]), ("other.csv", ["a", "b"])]
    assert files.scan_csv(spark, os.path.join(folder, "nowhere"), SCHEMA).rows.count() == 0


@pytest.mark.parametrize("broken", [0, 1, 2])
def test_extra_column_in_any_file_is_dropped(spark, scratch, broken):
    texts = {f"{i}.csv": f"a,b\n{i},x\n" for i in range(3)} | {f"{broken}.csv": f"a,extra,b\n{broken},e,x\n"}
    assert sorted(sum(_rows(files.scan_csv(spark, _write(scratch, texts), SCHEMA)).values(), [])) == [(str(i), "x") for i in range(3)]
