"""Session helpers: recommended settings, the shared checkpoint folder and the
workspace where jobs keep the tables, models and exports they write."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.churnscope.workspace"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "churnscope", master: str | None = None,
                  **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster leave ``master`` unset and pass the cluster's own settings;
    ``spark.checkpoint.dir`` should name a folder every executor can reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    When neither is set, a local-mode session gets a fresh temporary folder;
    a cluster session raises, because a machine-local folder cannot hold data
    that other executors must read back.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared "
                "by all executors")
        configured = tempfile.mkdtemp(prefix="churnscope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, *parts: str) -> str:
    """Folder for tables, models and exports written by the jobs.

    ``spark.churnscope.workspace`` wins when set; otherwise the workspace sits in the
    shared checkpoint folder.  Spark adds a part of its own for each application to that folder's
    path, which is left out here, so that the next application finds tables and models again.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/").rpartition("/")[0] + "/workspace"
    return "/".join([root.rstrip("/"), *parts])


def source_workspace(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Workspace subfolder private to one set of source tables."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(source_dir)
    full = path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toString()
    digest = hashlib.sha1(full.encode()).hexdigest()[:12]
    return workspace(spark, f"src-{digest}", *parts)
