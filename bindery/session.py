"""Spark session settings and shared storage locations for the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: adaptive execution (coalescing, skew-join splitting and
# runtime broadcast decisions), UTC session time, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small shuffles use all cores; only those beyond 64 MB a core are sized by bytes.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "bindery",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write state versions, cut lineage and keep streaming progress below it.  On a
    cluster this must be storage every executor can reach, so it is never invented:
    a session without the setting is refused.  Only a local-mode session (one machine,
    as in tests) without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="bindery-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when the session has none."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.conf.set("spark.checkpoint.dir", fallback)
    return checkpoint_root(spark)


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's outputs below the checkpoint root.

    ``run`` names the run; a fresh unique name is used when it is not given, so two runs
    never write into the same place.
    """
    return os.path.join(checkpoint_root(spark), "bindery", job, run or uuid.uuid4().hex)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with a short plan.

    Used between long chains of transformations: the plan stays small (each block-split
    scan uses its input twice, so chained scans would double the plan each time), and a
    lost executor recomputes from the checkpoint rather than from the start.
    """
    checkpoint_root(df.sparkSession)
    # Cached first: writing a reliable checkpoint otherwise computes the rows twice.
    df = df.persist()
    cut = df.checkpoint(eager=True)
    df.unpersist()
    return cut
