"""CSV export: one file, header, quoting, white space and nulls kept, none for empty results."""

from __future__ import annotations

import datetime as dt
import os

from paysentry.schemas import DECISION_SCHEMA
from paysentry.sources.csv_export import export_csv, read_csv_export


def _rows():
    t = dt.datetime(2026, 3, 2, 0, 0, 1, 250000, tzinfo=dt.timezone.utc)
    # Made-up decision rows with awkward text for the test.
    return [
        (1, 'tx "quoted", comma', " CUST_1 ", 12.5, 0.85, 1, "DECLINED", None, t, t),
        (2, "tx\nnewline", "", None, 0.65, 0, "REVIEW", "ML_MODEL", t.replace(microsecond=0), None),
        (3, "ünïcödé", "CUST_2", -0.1, 1.0e-7, 0, "APPROVED", "VELOCITY_RULE", t, t),
    ]


def test_round_trip_keeps_values(spark, scratch):
    df = spark.createDataFrame(_rows(), DECISION_SCHEMA).orderBy("id")
    path = export_csv(df, scratch, "x.csv")
    assert path and os.path.exists(path)
    text = open(path, encoding="utf-8").read()
    assert text.splitlines()[0] == ",".join(DECISION_SCHEMA.fieldNames())
    assert '"tx ""quoted"", comma"' in text and "2026-03-02 00:00:01.25" in text
    back = read_csv_export(spark, path, DECISION_SCHEMA)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]


def test_empty_result_writes_no_file(spark, scratch):
    df = spark.createDataFrame([], DECISION_SCHEMA)
    assert export_csv(df, scratch, "empty.csv") is None
    assert not os.path.exists(os.path.join(scratch, "empty.csv"))


def test_many_parts_keep_order_and_one_header(spark, scratch):
    df = spark.range(0, 5000).repartition(7).orderBy("id")
    path = export_csv(df, scratch, "r.csv")
    lines = open(path).read().splitlines()
    assert lines[0] == "id" and [int(x) for x in lines[1:]] == list(range(5000))


def test_tasks_share_a_file_with_line_breaks_in_texts(spark, scratch):
    # Made-up texts; some span several blocks of the file.
    texts = [(k, [f"plain {k}", f'a "b",\n\n"{k}\n', None, "", "\n" * 90 + '",\n"', 'say "x"'][k % 6]) for k in range(600)]
    df = spark.createDataFrame(texts, "id long, text string").coalesce(1)
    path = export_csv(df, scratch, "t.csv")
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        back = read_csv_export(spark, path, df.schema)
        assert back.rdd.getNumPartitions() > 20
        assert sorted(map(tuple, back.collect())) == texts
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
