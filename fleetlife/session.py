"""Session settings and the shared work folder of a job.

Jobs that write (curated tables, exported reports, stream checkpoints) put
their files under the folder the cluster names in `spark.checkpoint.dir`,
which is shared by all executors. Only a local session without that setting
gets a fresh temporary folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the fleet jobs: adaptive execution re-plans joins and
# coalesces small shuffles; UTC keeps timestamps stable; Arrow batches stay
# small because a model window is about 11 KB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "fleetlife", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; `conf` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job output.

    It is `spark.checkpoint.dir` when set. A local session without it gets a
    new temporary folder, which is then also registered as checkpoint folder;
    a cluster session without it is an error, because a machine-local folder
    is not visible to the other executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="fleetlife-")
    sc.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/fleetlife-work/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, eager: bool = True):
    """Checkpoint to the shared folder (reliable, survives a lost executor)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
