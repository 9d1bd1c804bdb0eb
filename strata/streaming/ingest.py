"""Incremental ingest of landing files into append-only bronze tables.

Per dataset: landing folder -> file stream -> rescue -> Parquet file sink, under
one checkpoint.  The first run stores the dataset schema; later runs read with
the stored schema plus any new columns found in the landing files, so values
that do not fit are rescued instead of silently dropped.  Each run processes
the files that no earlier run committed (``availableNow``) and stops, so a
rerun with no new files appends nothing, and a run stopped midway resumes from
its checkpoint without loss or repeats.  The file sink commits through its
metadata log, so readers of the bronze folder never see partial batches.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType
from pyspark.sql.utils import AnalysisException

from strata.config import LakeConfig
from strata.operators.rescue import RESCUE_COLUMN, fit_exactly, rescue_to_schema
from strata.session import CODEC
from strata.sources.lake import ensure_schema, register_table
from strata.sources.landing_lines import csv_records, csv_short, json_rejects, parse_csv_records, parse_json_lines
from strata.streaming.sources import run_until_drained, stream_parquet


@dataclass(frozen=True)
class IngestResult:
    dataset: str
    rows_added: int
    raw_rows: int


def stored_schema(spark: SparkSession, store: str) -> StructType | None:
    try:
        row = spark.read.text(store).first()
    except AnalysisException:
        return None
    return None if row is None else StructType.fromJson(json.loads(row[0]))


def tracked_schema(spark: SparkSession, landing: str, store: str) -> tuple[StructType, StructType]:
    """(stored schema, read schema): the stored one is fixed on the first run.

    The read schema adds columns that appeared in landing files since, so they
    reach the rescue column.  A column whose physical type differs between
    files fails the footer merge -- a clear error rather than silent loss.
    """
    landed = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(landing).schema
    schema = stored_schema(spark, store)
    if schema is None:
        schema = StructType([f for f in landed.fields if f.name != RESCUE_COLUMN])
        spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode("overwrite").text(store)
    known = set(schema.fieldNames())
    extra = [StructField(f.name, f.dataType, True) for f in landed.fields if f.name not in known]
    read = StructType([
        StructField(f.name, landed[f.name].dataType if f.name in landed.fieldNames() else f.dataType, True)
        for f in schema.fields
    ] + extra)
    return schema, read


def raw_row_count(spark: SparkSession, path: str) -> int:
    try:
        return spark.read.parquet(path).count()
    except AnalysisException:
        return 0


def start_ingest(
    spark: SparkSession, config: LakeConfig, dataset: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the ingest stream of ``dataset``; it stops once the backlog is processed."""
    schema, read = tracked_schema(spark, config.landing(dataset), config.schema_store(dataset))
    stream = stream_parquet(spark, config.landing(dataset), read, max_files_per_trigger, recursive=True)
    return (
        rescue_to_schema(stream, schema)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("compression", CODEC)
        .option("path", config.bronze(dataset))
        .option("checkpointLocation", config.checkpoint(f"ingest_{dataset}"))
        .trigger(availableNow=True)
        .start()
    )


def publish_bronze(spark: SparkSession, config: LakeConfig, dataset: str) -> DataFrame:
    ensure_schema(spark, config.bronze_schema)
    register_table(spark, config.bronze_table(dataset), config.bronze(dataset))
    return spark.read.table(config.bronze_table(dataset))


def ingest_dataset(spark: SparkSession, config: LakeConfig, dataset: str) -> IngestResult:
    """Run one incremental ingest to completion, register the bronze table, count rows."""
    before = raw_row_count(spark, config.bronze(dataset))
    run_until_drained(start_ingest(spark, config, dataset))
    after = publish_bronze(spark, config, dataset).count()
    return IngestResult(dataset, after - before, after)


def ingest_all(spark: SparkSession, config: LakeConfig) -> DataFrame:
    """Ingest every dataset of the manifest, each with its own schema store and checkpoint.

    The datasets' streams run concurrently and each is awaited before its
    bronze table is counted.  A failure in one dataset is reported after the
    others have finished, so their committed progress is kept.
    """
    before = {ds: raw_row_count(spark, config.bronze(ds)) for ds in config.datasets}
    running, failures = {}, []
    for dataset in config.datasets:
        try:
            running[dataset] = start_ingest(spark, config, dataset)
        except Exception as exc:  # e.g. an unreadable landing folder; the others still run
            failures.append((dataset, exc))
    results = []
    for dataset, query in running.items():
        try:
            run_until_drained(query)
            after = publish_bronze(spark, config, dataset).count()
            results.append(IngestResult(dataset, after - before[dataset], after))
        except Exception as exc:  # the other datasets' checkpoints stay valid
            failures.append((dataset, exc))
    if failures:
        names = ", ".join(d for d, _ in failures)
        raise RuntimeError(f"ingest failed for: {names}") from failures[0][1]
    rows = [(r.dataset, r.rows_added, r.raw_rows) for r in results]
    return spark.createDataFrame(rows, "dataset string, rows_added bigint, raw_rows bigint")


def compact_raw(spark: SparkSession, config: LakeConfig, dataset: str, small_files: int = 100) -> DataFrame:
    """Copy what was ingested since the last call into large files, one for up to ``small_files``, and publish these.

    The folder that ingest appends to stays as it is, so ingest goes on from its
    checkpoint and streams that read it meet no row twice.  Readers of the named
    table see the copied files as soon as a batch of them is complete; a copy that
    was stopped leaves none behind and is made again.
    """
    path, source = config.bronze(f"{dataset}_compact"), config.bronze(dataset)
    stream = stream_parquet(spark, source, spark.read.parquet(source).schema, small_files)
    query = (
        stream.coalesce(1).writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", config.checkpoint(f"compact_{dataset}"))
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(query)
    ensure_schema(spark, config.bronze_schema)
    register_table(spark, config.bronze_table(dataset), path)
    return spark.read.table(config.bronze_table(dataset))


def bronze_count(spark: SparkSession, config: LakeConfig, dataset: str) -> DataFrame:
    return spark.read.parquet(config.bronze(dataset)).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- files read one by one

# Where a Parquet footer keeps the schema of the Spark table that was written.
SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"

# Fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])


# Files up to this size are read whole for their footers, many in one job; larger ones are opened singly.
SMALL_FILE_BYTES = 16 << 20


def _layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``path`` and a digest of the column layout from ``path`` and ``footer`` of Parquet files."""
    for batch in batches:
        layouts = []
        for footer in batch.column("footer").to_pylist():
            found = pq.read_metadata(pa.BufferReader(b"PAR1" + footer))
            # The first line of the description names the Python object.
            columns = str(found.schema).split("\n", 1)[1].encode()
            layouts.append(hashlib.sha256(columns + (found.metadata or {}).get(SPARK_SCHEMA, b"")).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(layouts, pa.string())], names=["path", "layout"])


def files_by_schema(spark: SparkSession, lengths: dict[str, int]) -> dict[str, list[str]]:
    """The Parquet files among the keys of ``lengths``, which gives their sizes, by their schema as JSON.

    One job reads the footers of all small files; then one file of each layout is asked for its schema.
    """
    alike = defaultdict(list)
    small = [path for path, length in lengths.items() if length <= SMALL_FILE_BYTES]
    if small:
        # A file ends with its footer, the footer's length in four bytes, lowest first, and four letters.
        size = F.conv(F.concat(*[F.hex(F.substring("content", -at, 1)) for at in (5, 6, 7, 8)]), 16, 10).cast("int") + 8
        files = spark.read.format("binaryFile").load(small)
        footers = files.select("path", F.col("content").substr(-size, size).alias("footer"))
        for path, layout in footers.mapInArrow(_layouts, "path string, layout string").collect():
            alike[layout].append(path)
    groups = [*alike.values(), *([path] for path, length in lengths.items() if length > SMALL_FILE_BYTES)]
    with ThreadPoolExecutor(16) as pool:
        schemas = list(pool.map(lambda paths: spark.read.parquet(paths[0]).schema.json(), groups))
    found = defaultdict(list)
    for schema, paths in zip(schemas, groups):
        found[schema] += paths
    return found


def ingest_changing_files(
    spark: SparkSession, config: LakeConfig, dataset: str, schema: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Ingest Parquet landing files, at any depth, whose column types change between deliveries.

    The stream carries file names only.  Each batch groups its new files by the
    schema in their footers, reads every group with its own, and fits the rows
    to ``schema``, a DDL string (see :func:`strata.operators.rescue.fit_exactly`), so no file
    blocks the others.  A batch owns one folder of the raw table, written anew
    if the batch is replayed.
    """
    raw, name, wanted = config.bronze(dataset), config.bronze_table(dataset), StructType.fromDDL(schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        def reader():
            return batch.sparkSession.read.option("recursiveFileLookup", "true")

        alike = files_by_schema(batch.sparkSession, {row["path"]: row["length"] for row in batch.collect()})
        parts = [
            fit_exactly(reader().schema(StructType.fromJson(json.loads(footer))).parquet(*some), wanted)
            for footer, some in alike.items()
        ]
        if parts:
            reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(f"{raw}/{batch_id:08d}")

    query = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(config.landing(dataset)).select("path", "length").writeStream
        .option("checkpointLocation", config.checkpoint(f"ingest_changing_{dataset}"))
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(query)
    ensure_schema(spark, config.bronze_schema)
    register_table(spark, name, raw, nested=True)
    return spark.read.table(name)


def landing_file_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Stream landing text files as ``(source_file, line_no, body, landed_at)`` rows.

    Each file is read whole (the ``binaryFile`` source gives one row per file)
    so its lines keep their numbers and a CSV header travels with its records;
    one trailing newline is ignored and ``\\r\\n`` endings are accepted.
    ``landed_at`` is the file's modification time.
    """
    text = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true").load(landing)
        .select(
            F.col("path").alias("source_file"),
            F.col("modificationTime").alias("landed_at"),
            F.regexp_replace(F.decode("content", "UTF-8"), r"\r?\n$", "").alias("value"),
        )
    )
    lines = text.select(
        "source_file", "landed_at", F.posexplode(F.split("value", r"\r?\n")).alias("pos", "body")
    )
    return lines.select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"), "body", "landed_at")


def ingest_text_files(spark: SparkSession, config: LakeConfig, dataset: str, fmt: str, schema: dict[str, str]) -> DataFrame:
    """Incrementally ingest JSON-lines (``fmt='json'``) or CSV landing files of ``dataset``.

    Rows that parse are appended to the bronze table with ``_rescued_data``;
    lines that cannot become rows go to the dataset's quarantine table.  Each
    batch writes to folders named by its batch id (overwritten on replay), and
    the checkpoint makes reruns skip files already ingested.
    """
    raw, quarantine = config.bronze(dataset), config.quarantine(dataset)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if fmt == "json":
            rows = parse_json_lines(batch, schema)
            bad = json_rejects(batch).withColumn("reason", F.lit("not_json_object"))
        else:
            records = csv_records(batch)
            rows = parse_csv_records(records, schema)
            bad = records.filter(csv_short(records)).withColumn("reason", F.lit("too_few_fields"))
        rows.write.mode("overwrite").parquet(f"{raw}/batch={batch_id:08d}")
        bad.select("source_file", "line_no", "body", F.lit(fmt).alias("format"), "reason").write.mode(
            "overwrite"
        ).parquet(f"{quarantine}/batch={batch_id:08d}")

    query = (
        landing_file_lines(spark, config.landing(dataset)).writeStream
        .option("checkpointLocation", config.checkpoint(f"ingest_{fmt}_{dataset}"))
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(query)
    return spark.read.option("recursiveFileLookup", "true").parquet(raw)
