"""Tables of the lake: external Parquet tables in the session catalog.

Three kinds of table are written:

* **overwrite tables** (silver in full mode, quarantine re-reads) are replaced
  whole on each run: the folder is overwritten and the catalog entry re-pointed;
* **versioned tables** (the product dimension, streamed aggregates) are upserted.  Spark
  cannot overwrite a Parquet table while reading it, so each commit writes the
  merged result into a new numbered folder and then appends one row to the
  table's commit list; readers take the newest committed version.  A failed
  write leaves no commit row, so readers never see it.  This assumes one
  writer per table and rewrites the table per commit;
* **partitioned tables** (the order fact, the customer dimension, streamed
  current orders) are upserted partition by partition: a load rewrites only the
  partitions it touches and publishes them in one commit.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from strata.operators.joins import are_few, null_safe_condition
from strata.session import CODEC, store, work_root


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create a catalog schema (database) if it is missing.

    Its folder defaults to the shared work root, never the process's working directory.
    """
    where = location or f"{work_root(spark)}/catalog/{schema}.db"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{where}'")


def register_table(spark: SparkSession, name: str, path: str, nested: bool = False) -> None:
    """Point catalog table ``name`` (``schema.table``) at the Parquet folder ``path``.

    ``nested`` takes the files of all folders below it, whose names are not columns.
    """
    options = "OPTIONS (recursiveFileLookup 'true') " if nested else ""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet {options}LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def publish_overwrite(df: DataFrame, path: str, name: str | None = None) -> None:
    """Replace the folder ``path`` with ``df`` and (re)register it as ``name``."""
    df.write.mode("overwrite").option("compression", CODEC).parquet(path)
    if name:
        register_table(df.sparkSession, name, path)


def create_table(df: DataFrame, path: str, name: str) -> None:
    """Save ``df`` as a new table; if its name or its folder is taken, fail and leave both as they are."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        raise FileExistsError(f"table {name} exists already")
    df.write.mode("error").parquet(path)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


class VersionedTable:
    """A Parquet table updated by writing whole new versions.

    ``{path}/commits`` lists committed versions; ``{path}/version-NNNNNNNN``
    holds the data of each.  ``name`` optionally registers the newest version
    in the catalog after each commit.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name
        self._version: int | None = None

    @property
    def _commits(self) -> str:
        return f"{self.path}/commits"

    def data_path(self, version: int) -> str:
        """Folder holding the data of ``version``."""
        return f"{self.path}/version-{version:08d}"

    def current_version(self) -> int | None:
        """Newest committed version; read once, then tracked by this (single) writer."""
        if self._version is not None:
            return self._version
        try:
            row = self.spark.read.parquet(self._commits).agg(F.max("version").alias("v")).first()
        except AnalysisException:
            return None
        self._version = None if row is None or row["v"] is None else int(row["v"])
        return self._version

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame | None:
        """The newest committed version, or None before the first commit."""
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(self.data_path(v))

    def empty_old_versions(self) -> None:
        """Overwrite all versions but the newest with no rows, so that no file holds what they held."""
        newest = self.current_version()
        for version in range(1, newest or 1):
            old = self.spark.read.parquet(self.data_path(version))
            if old.limit(1).count():
                self.spark.createDataFrame([], old.schema).write.mode("overwrite").parquet(self.data_path(version))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and make it current."""
        current = self.current_version()
        version = 1 if current is None else current + 1
        df.write.mode("overwrite").option("compression", CODEC).parquet(self.data_path(version))
        marker = self.spark.range(1).select(
            F.lit(version).cast("int").alias("version"), F.current_timestamp().alias("committed_at")
        )
        marker.write.mode("append").parquet(self._commits)
        self._version = version
        if self.name:
            register_table(self.spark, self.name, self.data_path(version))
        return version


class BatchTable:
    """Rows kept by streaming batch, one folder each.

    A batch reads what earlier ones left and writes its own folder anew, so
    running it again gives the same table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def before(self, batch_id: int | None = None) -> DataFrame | None:
        """Rows, with their ``batch``, of the batches before ``batch_id`` (default: of all); None if there are none."""
        try:
            rows = self.spark.read.parquet(self.path)
        except AnalysisException:
            return None
        return rows if batch_id is None else rows.where(F.col("batch") < batch_id)

    def last_before(self, batch_id: int | None = None) -> DataFrame | None:
        """Rows of the newest of these batches alone."""
        rows = self.before(batch_id)
        last = None if rows is None else rows.agg(F.max("batch")).first()[0]
        return None if last is None else rows.where(F.col("batch") == last).drop("batch")

    def write(self, batch_id: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


class PartitionedTable:
    """A Parquet table partitioned by one derived column, upserted partition by partition.

    For very large tables (the order fact, the customer dimension) rewriting
    everything on each load is the bottleneck.  Here a load rewrites only the
    *affected* partitions: those its rows fall into plus those holding the
    stored rows it replaces (found by a key-only lookup, left out where
    ``by_key`` says that the key alone decides the partition).

    Load N writes its partitions to ``{path}/load=N`` and then appends one file
    to the table's commit list that names them.  Readers take each partition
    from the newest load that committed it.  So they see all partitions of a
    load at once, and a load stopped midway leaves the table as it was.  This
    assumes one writer per table.  Partition values must be plain text that
    needs no escaping in a folder name, or NULL.

    ``columns`` fixes the stored columns; by default those of the first load stay.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: list[str] | None,
        partition_name: str,
        partition_value: Column,
        name: str | None = None,
        by_key: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = list(columns) if columns else None
        self.part = partition_name
        self.partition_value = partition_value.cast("string")
        self.name = name
        self.by_key = by_key
        self._version: int | None = None
        self._schema: StructType | None = None
        self._placed: dict[str | None, int] = {}

    @property
    def _commits(self) -> str:
        return f"{self.path}_commits"

    def data_path(self, version: int) -> str:
        """Folder holding the partitions that load ``version`` wrote."""
        return f"{self.path}/load={version}"

    def _folder(self, part: str | None, version: int) -> str:
        return f"{self.data_path(version)}/{self.part}={'__HIVE_DEFAULT_PARTITION__' if part is None else part}"

    def current_version(self) -> int | None:
        """Newest committed load; the commit list is read once, then tracked by this (single) writer.

        One row per partition reaches this process.
        """
        if self._version is None:
            try:
                commits = self.spark.read.parquet(self._commits)
            except AnalysisException:
                return None
            newest = commits.groupBy("part").agg(F.max(F.struct("load", "filled", "schema")).alias("newest"))
            rows = [(r["part"], r["newest"]) for r in newest.collect()]
            self._placed = {part: newest["load"] for part, newest in rows if newest["filled"]}
            last = max((newest for _, newest in rows), key=lambda newest: newest["load"])
            self._version, self._schema = last["load"], StructType.fromJson(json.loads(last["schema"]))
        return self._version

    def exists(self) -> bool:
        return self.current_version() is not None

    def _read(self, placed: dict[str | None, int]) -> DataFrame:
        """Rows of some partitions, with the partition column."""
        schema = StructType([*self._schema.fields, StructField(self.part, StringType())])
        if not placed:
            return self.spark.createDataFrame([], schema)
        folders = [self._folder(part, version) for part, version in placed.items()]
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).select(*schema.names)

    def read(self) -> DataFrame | None:
        """The committed rows, or None before the first load."""
        return self._read(self._placed).drop(self.part) if self.exists() else None

    def _write(self, rows: DataFrame, version: int, mode: str = "overwrite", placed: bool = False) -> None:
        """Write ``rows`` to the folder of a load; ``placed`` rows come from few partitions a task and do not move.

        Rows that landed together have much in common, so they are stored next to each other.
        """
        parted = rows.withColumn(self.part, self.partition_value)
        if not placed:
            # Rebalancing writes few files per partition and still splits large ones over many tasks.
            parted = parted.hint("rebalance", self.part)
        alike = [c for c in ("landed_at", "source_file") if c in rows.columns]
        parted = parted.sortWithinPartitions(self.part, *alike)
        parted.write.mode(mode).partitionBy(self.part).option("compression", CODEC).parquet(self.data_path(version))

    def _filled(self, version: int) -> set[str | None]:
        """The partitions that a load wrote."""
        parts = self.spark.read.schema(StructType([StructField(self.part, StringType())])).parquet(self.data_path(version))
        return {r[0] for r in parts.distinct().collect()}

    def _publish(self, rows: DataFrame, replaced: set[str | None]) -> None:
        """Write ``rows`` as the next load, in place of the partitions ``replaced``."""
        version = (self.current_version() or 0) + 1
        self._write(rows, version)
        self._commit(version, rows.schema, replaced)

    def _commit(self, version: int, schema: StructType, replaced: set[str | None]) -> None:
        """Make a written load current, in place of the partitions ``replaced``."""
        filled = self._filled(version)
        entries = [(version, part, part in filled, schema.json()) for part in filled | replaced or {None}]
        entries = self.spark.createDataFrame(entries, "load int, part string, filled boolean, schema string")
        entries.coalesce(1).write.mode("append").parquet(self._commits)
        kept = {part: load for part, load in self._placed.items() if part not in replaced}
        self._placed, self._version, self._schema = kept | dict.fromkeys(filled, version), version, schema
        if self.name:
            self.register()

    def register(self, name: str | None = None) -> None:
        """Point a view of the catalog at the committed partitions, in one step."""
        columns = ", ".join(f"`{c}`" for c in self._schema.names)
        folders = ",".join(self._folder(part, version).removeprefix(f"{self.path}/") for part, version in self._placed.items())
        source = f"parquet.`{self.path}/{{{folders}}}`"
        if not self._placed:
            columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self._schema.fields)
            source = "range(0)"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name or self.name} AS SELECT {columns} FROM {source}")

    def commit(self, df: DataFrame) -> int:
        """Replace all rows with ``df``."""
        self.current_version()
        self._publish(df.select(*(self.columns or df.columns)), set(self._placed))
        return self._version

    def upsert(self, source: DataFrame, keys: list[str], merge: Callable[[DataFrame, DataFrame], DataFrame], unique: bool = False) -> None:
        """Merge ``source`` into the table with ``merge(target_rows, source_rows)``.

        ``merge`` receives the stored rows of the affected partitions and the
        source rows (both without the partition column) and returns the rows
        those partitions should hold.  A source without rows commits nothing.
        ``unique`` says that no two source rows share their keys, so a first load
        stores them as they are.
        """
        if not self.exists():
            rows = source.select(*(self.columns or source.columns))
            self._publish(rows if unique else merge(rows.limit(0), rows), set())
            return
        rows = store(source.select(*self._schema.names), "upsert")
        touched = rows.select(self.partition_value.alias(self.part))
        if not self.by_key:
            stored = self._read(self._placed).select(*keys, self.part)
            hits = stored.join(rows.select(*keys), null_safe_condition(stored, rows, keys), "left_semi")
            touched = touched.union(hits.select(self.part))
        affected = {r[0] for r in touched.distinct().collect()}
        if affected:
            scope = self._read({part: load for part, load in self._placed.items() if part in affected})
            self._publish(merge(scope.drop(self.part), rows), affected)

    def replace(self, source: DataFrame, keys: list[str], gone: DataFrame | None = None) -> None:
        """Put ``source`` in the place of the stored rows that share their ``keys`` with ``gone`` (default: with ``source``).

        Source rows move once, into their partitions of the new load.  Stored rows
        are written again only where a partition changes and keeps some of them.
        If no row comes or goes, nothing is committed.
        """
        if not self.exists():
            self._publish(source.select(*(self.columns or source.columns)), set())
            return
        version = self._version + 1
        self._write(source.select(*self._schema.names), version)
        filled = self._filled(version)
        if gone is None:
            gone = self._read(dict.fromkeys(filled, version))
        gone = gone.select(*keys).distinct()
        stored = self._read(self._placed).select(*keys, self.part)
        found = stored.join(gone.withColumn("__gone", F.lit(True)), null_safe_condition(stored, gone, keys), "left")
        counts = found.groupBy(self.part).agg(F.count(F.lit(1)).alias("rows"), F.count("__gone").alias("gone")).collect()
        changed = filled | {r[self.part] for r in counts if r["gone"]}
        rest = {r[self.part]: self._placed[r[self.part]] for r in counts if r[self.part] in changed and r["gone"] < r["rows"]}
        if rest:
            rows, few = self._read(rest).drop(self.part), are_few(gone)
            kept = rows.join(F.broadcast(gone) if few else gone, null_safe_condition(rows, gone, keys), "left_anti")
            self._write(kept, version, "append", placed=few)
        if changed:
            self._commit(version, self._schema, changed)

    def follow(self, source: PartitionedTable, change: Callable[[DataFrame], DataFrame]) -> None:
        """Bring this table up to date with ``source``, which is partitioned alike: it holds ``change`` of its rows.

        ``change`` works row by row and leaves the partition as it is.  Only partitions
        that ``source`` wrote or emptied since are written, and their rows do not move.
        """
        if not source.exists() or source.current_version() == self.current_version():
            return
        behind = {part: load for part, load in source._placed.items() if self._placed.get(part) != load}
        rows = change(source._read(behind).drop(source.part))
        self._write(rows, source.current_version(), placed=True)
        self._commit(source.current_version(), rows.schema, set(behind) | (set(self._placed) - set(source._placed)))

    def empty_old_versions(self) -> None:
        """Overwrite partitions that newer loads replaced with no rows, so that no file holds what they held."""
        if not self.exists():
            return
        none = self.spark.createDataFrame([], self._schema)
        current = set(self._placed.values())
        written = self.spark.read.parquet(self._commits).where("filled").select("load", "part").collect()
        old = {self.data_path(load) for load, _ in written if load not in current}
        old |= {self._folder(part, load) for load, part in written if load in current and self._placed.get(part) != load}
        for folder in sorted(old):
            if self.spark.read.schema(self._schema).parquet(folder).limit(1).count():
                none.write.mode("overwrite").parquet(folder)
