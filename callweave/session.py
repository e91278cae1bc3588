"""Session settings and the shared folders that jobs write to.

Jobs write results, quarantines and streaming checkpoints under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), one fresh run folder per
call, so reruns never touch earlier runs and a lost executor only costs a
recomputation from durable data.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs in this package at any scale: adaptive execution
# re-plans joins and coalesces partitions at runtime, and skew handling splits
# the partitions that hub phone numbers make hot.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "callweave",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` or the context's checkpoint
    folder. Only a local-mode session without one gets a fresh temporary
    folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running callweave jobs")
    local = tempfile.mkdtemp(prefix="callweave-")
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{shared_dir(spark)}/callweave/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and return the result.

    Iterative algorithms call this each round so plans stay small and a lost
    executor recomputes from the checkpoint, not from the first round.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)



def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder stands at ``path``, in any store that Spark reads."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run.

    Only for a job's own scratch output; never call it on a path that came
    from an argument, a setting or the data.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def bucketed_table(df: DataFrame, keys: list[str], buckets: int, path: str) -> tuple[DataFrame, str]:
    """Write ``df`` as a table bucketed by ``keys`` at ``path``; return it and its name.

    Joins on exactly ``keys`` then shuffle only the other side, so a table
    joined once per round of a loop is partitioned once, not every round. The
    rows are dealt by the keys first, so each bucket is one file.
    """
    spark = df.sparkSession
    name = f"callweave_{uuid.uuid4().hex}"
    df.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).option("path", path).saveAsTable(name)
    return spark.table(name), name
