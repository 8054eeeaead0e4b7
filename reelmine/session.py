"""Session helpers: recommended settings and the shared work folder.

Jobs that must persist something (result tables, mined levels, streaming
checkpoints) write below the shared folder named by ``spark.checkpoint.dir``.
On a cluster that folder must be on shared storage; the library never picks a
machine-local folder there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in this package: adaptive execution with
# partition coalescing and skew splitting, UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def builder(app_name: str = "reelmine", master: str | None = None, **conf: str):
    """A SparkSession builder with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for durable intermediate and result data.

    Taken from the session's checkpoint directory or ``spark.checkpoint.dir``.
    Only a local-mode session without either setting gets a fresh temporary
    folder; any other session without one is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="reelmine-")
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{shared_dir(spark)}/reelmine/{job}/{uuid.uuid4().hex}"
