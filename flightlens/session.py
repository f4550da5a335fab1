"""Session settings and the shared working folder for stateful jobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (coalesces small
# shuffle partitions, splits skewed ones) and zone-less date arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "flightlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`. On a cluster leave ``master``
    unset and let the launcher decide."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and job-owned tables: the
    session's ``spark.checkpoint.dir``, else the context's checkpoint folder,
    else a folder under the warehouse directory. The context's checkpoint
    folder is set from it when unset, so ``DataFrame.checkpoint`` works."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = _context_checkpoint_dir(spark)
    if not root:
        root = current
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_flightlens_work"
    if current is None:
        try:
            spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/rdd")
        except Exception:
            pass  # a remote session configures checkpoints on the server side
    return root.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


# Bumped whenever the layout of job state changes, so old state is never resumed.
STATE_VERSION = "2"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, so a rerun over the same
    input resumes its own state and a different input never shares it."""
    tag = hashlib.sha1("\x00".join([STATE_VERSION, *inputs]).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/flightlens/{job}/{tag}"


def new_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for the output of one run of a job; it does not exist yet."""
    return f"{job_dir(spark, job, *inputs)}/{uuid.uuid4().hex}"
