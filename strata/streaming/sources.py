"""Streaming sources over Parquet folders and single table files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.sources.tables import table_path


def stream_parquet(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None,
    glob: str | None = None, recursive: bool = False,
) -> DataFrame:
    """Stream the Parquet files of ``folder``; each run reads only files not yet seen.

    ``recursive`` also picks up files in nested folders (e.g. landing zones
    organised by date) without treating folder names as partition columns.
    """
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream one source table, stored as a file or as a folder of files."""
    path = table_path(data_dir, table)
    # A pattern that only this path matches: the file source takes a single file by pattern, not by name.
    return stream_parquet(spark, f"{path[:-1]}[{path[-1]}]", spark.read.parquet(path).schema)


def run_until_drained(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process its backlog and stop; re-raise failures."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
    return query
