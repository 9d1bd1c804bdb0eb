"""Where a job may write: the shared checkpoint folder of the session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"

# Codec of the Parquet files that jobs write: they are read at least as often as written, so they are packed well.
CODEC = "zstd"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, materialised intermediates and the tables they
    publish below this folder, so every executor can reach them.  On a local
    master with no setting the local disk *is* the shared storage, so a fresh
    temporary folder is chosen and registered; on a cluster an unset folder is
    an error rather than a silent machine-local fallback.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_CONF_KEY} must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/strata-runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut lineage with a reliable checkpoint in the shared work root.

    Used before steps whose result must not change if a stage is recomputed
    after an executor loss (range-partition sampling, generated ids).
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df, job: str):
    """Write ``df`` as Parquet to a fresh folder of the shared work root and read it back.

    Like :func:`materialize`, but compressed, and later reads take only the
    columns they need.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
