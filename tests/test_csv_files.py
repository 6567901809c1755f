"""CSV files as keyed log records, compared with Python's own CSV reader."""

import csv
import io
import json
import os

import pytest

from souk.plans.logs import csv_people_to_log
from souk.sources.csv_files import csv_log_records
from souk.sources.tables import read_table

csv.field_size_limit(1 << 24)


def expected(body):
    lines = [x for x in csv.reader(io.StringIO(body or "", newline="")) if any(f.strip() for f in x) or len(x) > 1]
    return [{k.strip(): v for k, v in zip(lines[0], x) if v} for x in lines[1:]]


# Bodies made up for the test.
@pytest.mark.parametrize("body, keys", [
    ('id,name\n1,"Ann, ""A"""\r\n\r\n 2 ,"two\nlines"', ["1", "2"]),
    ("name,id,city\n,7,\nBo\n", ["7", None]),
    ("id,name", []), ("", []), (None, []), ("name\nx\n", [None]), ("id,name\n1,a,b,c\n", ["1"]),
    ("id,name\n3," + "long " * 50_000, ["3"]), ('id,name\n4,"' + 'a ""b"" ' * 20_000 + '"\n', ["4"]),
])
def test_lines(spark, body, keys):
    files = spark.createDataFrame([("f.csv", body, None)], "file_name string, body string, arrived_at timestamp")
    rows = csv_log_records(files, "id", "people").orderBy("position").collect()
    assert [r["key"] for r in rows] == keys
    assert [json.loads(r["value"]) for r in rows] == expected(body)
    assert [r["position"] for r in rows] == list(range(len(rows)))


def test_delivered_files(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = {}
    for r in csv_people_to_log(spark, folder).orderBy("file_name", "position").collect():
        found.setdefault(r["file_name"], []).append(json.loads(r["value"]))
    bodies = {r["file_name"]: r["body"] for r in read_table(spark, folder, "people_files").collect()}
    assert found == {name: rows for name, body in bodies.items() if (rows := expected(body))}
