"""Lake tables: versioned commits and partition-scoped upserts."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from strata.operators.merge import merge_latest, merge_upsert
from strata.session import work_root
from strata.sources.lake import PartitionedTable, VersionedTable


@pytest.fixture
def root(spark):
    return f"{work_root(spark)}/test-tables/{uuid.uuid4().hex[:10]}"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _latest(stored, new):
    return merge_latest(stored, new, ["k"], ["t", "v"])


def _table(spark, path):
    return PartitionedTable(spark, path, ["k", "t", "v", "m"], "part", F.col("m"))


SCHEMA = "k int, t int, v string, m string"


def test_partitioned_upsert_moves_rows_and_empties_partitions(spark, root):
    table = _table(spark, f"{root}/p")
    first = spark.createDataFrame([(1, 1, "a", "2024-01"), (1, 2, "b", "2024-01"), (2, 1, "x", "2024-02")], SCHEMA)
    table.upsert(first, ["k"], _latest)
    assert _rows(table.read()) == [(1, 2, "b", "2024-01"), (2, 1, "x", "2024-02")]

    # Key 1 is corrected in a later month; its only month becomes empty.
    moved = spark.createDataFrame([(1, 3, "c", "2024-03"), (3, 1, "y", "2024-03")], SCHEMA)
    table.upsert(moved, ["k"], _latest)
    assert _rows(table.read()) == [(1, 3, "c", "2024-03"), (2, 1, "x", "2024-02"), (3, 1, "y", "2024-03")]

    # A stale record and a replay change nothing.
    table.upsert(spark.createDataFrame([(1, 2, "old", "2024-01")], SCHEMA), ["k"], _latest)
    table.upsert(moved, ["k"], _latest)
    assert _rows(table.read()) == [(1, 3, "c", "2024-03"), (2, 1, "x", "2024-02"), (3, 1, "y", "2024-03")]


def test_partitioned_upsert_replaces_whole_rows_and_null_partitions(spark, root):
    table = _table(spark, f"{root}/q")
    def replace(stored, new):
        return merge_upsert(stored, new, ["k"], check=False)

    table.upsert(spark.createDataFrame([(1, 1, "a", None), (2, 1, "b", "2024-01")], SCHEMA), ["k"], replace)
    table.upsert(spark.createDataFrame([(1, 0, "A", None)], SCHEMA), ["k"], replace)
    assert _rows(table.read()) == [(1, 0, "A", None), (2, 1, "b", "2024-01")]


def test_versioned_table_commits_new_versions(spark, root):
    table = VersionedTable(spark, f"{root}/v")
    assert table.read() is None
    table.commit(spark.createDataFrame([(1,)], "k int"))
    table.commit(table.read().union(spark.createDataFrame([(2,)], "k int")))
    assert table.current_version() == 2
    assert _rows(VersionedTable(spark, f"{root}/v").read()) == [(1,), (2,)]


def test_a_load_that_stops_before_its_commit_leaves_the_table_whole(spark, root, monkeypatch):
    table = _table(spark, f"{root}/p")
    first = [(1, 1, "a", "2024-01"), (2, 1, "x", "2024-02")]
    table.upsert(spark.createDataFrame(first, SCHEMA), ["k"], _latest)
    later = spark.createDataFrame([(1, 2, "b", "2024-01"), (2, 2, "y", "2024-03")], SCHEMA)

    stopped = _table(spark, f"{root}/p")
    stopped.exists()
    # Partitions are written, but the list of commits cannot be.
    monkeypatch.setattr(PartitionedTable, "_commits", property(lambda _: "nowhere://commits"))
    with pytest.raises(Exception, match="nowhere"):
        stopped.upsert(later, ["k"], _latest)
    monkeypatch.undo()
    assert _rows(_table(spark, f"{root}/p").read()) == first

    again = _table(spark, f"{root}/p")
    again.upsert(later, ["k"], _latest)
    assert _rows(again.read()) == _rows(_table(spark, f"{root}/p").read()) == [(1, 2, "b", "2024-01"), (2, 2, "y", "2024-03")]


def test_partitioned_table_without_rows_keeps_its_columns_and_view(spark, root):
    schema = f"v{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE SCHEMA {schema}")
    table = PartitionedTable(spark, f"{root}/e", None, "part", F.col("m"), f"{schema}.rows")
    table.upsert(spark.createDataFrame([], SCHEMA), ["k"], _latest)
    assert table.read().columns == spark.table(f"{schema}.rows").columns == ["k", "t", "v", "m"]
    table.upsert(spark.createDataFrame([(1, 1, "a", None), (2, 1, "b", "2024-01")], SCHEMA), ["k"], _latest)
    assert _rows(spark.table(f"{schema}.rows")) == [(1, 1, "a", None), (2, 1, "b", "2024-01")]
    table.commit(spark.createDataFrame([(3, 1, "c", "2024-02")], SCHEMA))
    assert _rows(spark.table(f"{schema}.rows")) == _rows(table.read()) == [(3, 1, "c", "2024-02")]
    table.empty_old_versions()
    assert spark.read.parquet(table.data_path(2)).count() == 0
    assert _rows(table.read()) == [(3, 1, "c", "2024-02")]


def test_replacing_rows_writes_only_partitions_that_change(spark, root):
    table = _table(spark, f"{root}/r")
    table.replace(spark.createDataFrame([(1, 1, "a", "2024-01"), (2, 1, "b", "2024-01"), (3, 1, "c", "2024-02"), (4, 1, "d", None)], SCHEMA), ["k"])
    kept = {f for f in table.read().inputFiles() if "part=2024-02" in f}
    # Key 1 moves to a new partition; key 2 stays in the one it leaves.
    table.replace(spark.createDataFrame([(1, 2, "A", "2024-03"), (4, 2, "D", None)], SCHEMA), ["k"])
    want = [(1, 2, "A", "2024-03"), (2, 1, "b", "2024-01"), (3, 1, "c", "2024-02"), (4, 2, "D", None)]
    assert _rows(table.read()) == _rows(_table(spark, f"{root}/r").read()) == want
    assert kept and kept <= set(table.read().inputFiles())

    none = table.read().limit(0)
    table.replace(none, ["k"])
    table.replace(none, ["k"], spark.createDataFrame([(9,)], "k int"))
    assert table.current_version() == 2
    table.replace(none, ["v"], spark.createDataFrame([("c",), ("b",)], "v string"))
    assert _rows(table.read()) == [want[0], want[3]]


def test_a_table_follows_another_partition_by_partition(spark, root):
    source, copy = _table(spark, f"{root}/s"), _table(spark, f"{root}/c")

    def doubled(rows):
        return rows.withColumn("t", F.col("t") * 2)

    source.replace(spark.createDataFrame([(1, 1, "a", "2024-01"), (2, 1, "b", "2024-02")], SCHEMA), ["k"])
    copy.follow(source, doubled)
    files = {f for f in copy.read().inputFiles() if "part=2024-02" in f}
    # Two loads pass before the copy follows again, and the first empties a partition.
    source.replace(spark.createDataFrame([(1, 5, "a", "2024-03")], SCHEMA), ["k"])
    source.replace(spark.createDataFrame([(3, 1, "c", "2024-03")], SCHEMA), ["k"])
    copy = _table(spark, f"{root}/c")
    copy.follow(source, doubled)
    assert _rows(copy.read()) == _rows(doubled(source.read())) == [(1, 10, "a", "2024-03"), (2, 2, "b", "2024-02"), (3, 2, "c", "2024-03")]
    assert files and files <= set(copy.read().inputFiles())
