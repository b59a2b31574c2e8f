"""Merging the decision table's files: no row is lost, repeated or changed, whatever happens meanwhile."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paysentry.sources import arrangement, tables
from paysentry.sources.decision_table import (
    DecisionTable,
    arrange_table,
    lookup_customer_window,
    read_scored,
    write_scored,
)


def _rows(df):
    return sorted(map(tuple, df.select("id", "transaction_id", "customer_id", "amount", "created_at", "created_date").collect()), key=str)


def _files(spark, path):
    return sum(map(len, arrangement.current_files(spark, path).values()))


@pytest.fixture()
def table(spark, tiny_dir, scratch):
    """200 decisions in 10 appends that each touch all days."""
    path = f"{scratch}/decisions"
    some = tables.decisions(spark, tiny_dir).where("id <= 200").cache()
    for k in range(10):
        write_scored(some.where(F.pmod(F.xxhash64("id"), F.lit(10)) == k).coalesce(1), path)
    return path


def test_merged_table_holds_the_same_rows_in_fewer_files(spark, table):
    before, files = _rows(read_scored(spark, table, with_partition=True)), _files(spark, table)
    assert arrange_table(spark, table) > 0
    assert _files(spark, table) < files / 3
    assert _rows(read_scored(spark, table, with_partition=True)) == before
    assert arrange_table(spark, table) == 0  # nothing left to merge
    assert set(arrangement.replaced_files(spark, table)).isdisjoint(sum(arrangement.current_files(spark, table).values(), []))
    assert spark.read.parquet(table).count() == len(before)  # also for readers that know nothing of merges


def test_appends_and_further_merges_keep_every_row(spark, table, tiny_dir):
    arrange_table(spark, table)
    more = tables.decisions(spark, tiny_dir).where("id > 200").cache()
    before = _rows(read_scored(spark, table, with_partition=True))
    for k in range(9):
        DecisionTable(spark, table).append(more.where(F.pmod(F.xxhash64("id"), F.lit(9)) == k).coalesce(1))
    both = _rows(read_scored(spark, table, with_partition=True))
    assert len(both) == len(before) + more.count()
    assert arrange_table(spark, table) > 0
    assert _rows(read_scored(spark, table, with_partition=True)) == both


def test_a_merge_that_stops_midway_changes_nothing(spark, table, monkeypatch):
    before = _rows(read_scored(spark, table, with_partition=True))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(arrangement, "create_file", stop)
        with pytest.raises(KeyboardInterrupt):
            arrange_table(spark, table)
    assert _rows(read_scored(spark, table, with_partition=True)) == before
    assert arrange_table(spark, table) > 0
    assert _rows(read_scored(spark, table, with_partition=True)) == before


def test_of_two_merges_at_once_one_fails(spark, table, monkeypatch):
    before, publish = _rows(read_scored(spark, table, with_partition=True)), arrangement.create_file

    def late(*args):
        monkeypatch.setattr(arrangement, "create_file", publish)
        arrange_table(spark, table)
        publish(*args)

    monkeypatch.setattr(arrangement, "create_file", late)
    with pytest.raises(Exception, match="(?i)exist"):
        arrange_table(spark, table)
    assert _rows(read_scored(spark, table, with_partition=True)) == before


def test_lookup_reads_little_of_an_arranged_table(spark, small_dir, scratch):
    path, customer = f"{scratch}/decisions", "CUST_900000001"
    decisions = tables.decisions(spark, small_dir)
    write_scored(decisions, path)
    arrange_table(spark, path, least_files=1, rows_per_file=200)
    late = decisions.where("customer_id <> '" + customer + "'").limit(1).withColumn("customer_id", F.lit(customer)).withColumn(
        "created_at", F.lit("2026-02-27 13:00:00+00:00").cast("timestamp")).withColumn("id", F.lit(10**9).cast("long"))
    write_scored(late, path)
    found = lookup_customer_window(spark, path, customer, "2026-02-27 12:00:00", "2026-02-28 12:00:00")
    own = read_scored(spark, path).where(F.col("customer_id") == customer)
    want = own.where("created_at between timestamp'2026-02-27 12:00:00Z' and timestamp'2026-02-28 12:00:00Z'")
    rows = found.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, want.collect())) and 10**9 in {r["id"] for r in rows}
    scanned = _rows_scanned(spark, found)
    assert scanned < decisions.count() / 8, scanned
    assert lookup_customer_window(spark, path, customer, "2026-02-28 12:00:00", "2026-02-27 12:00:00").count() == 0
    assert lookup_customer_window(spark, path, customer.lower(), "2026-02-20 12:00:00", "2026-03-27 12:00:00").count() == 0


def _rows_scanned(spark, df):
    """Rows that the scans of a finished plan handed on."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df.select("*")
        execution = plan._jdf.queryExecution()
        execution.executedPlan().executeCollect()
        leaves = execution.executedPlan().collectLeaves()
        return sum(leaves.apply(k).metrics().apply("numOutputRows").value() for k in range(leaves.size())
                   if leaves.apply(k).metrics().contains("numOutputRows"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
