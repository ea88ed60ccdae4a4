"""Session settings and the shared working folder.

Jobs cut lineage and stage tables in the folder the cluster names in
``spark.checkpoint.dir``. On a local session without that setting a fresh
temporary folder is created once per session; on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings this library's jobs are written for: adaptive execution (runtime
# partition coalescing, skew-join splitting, runtime broadcast of small sides)
# and UTC timestamps so that exported instants compare the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "wardline", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for stages and state, registering it with the context.

    The folder is ``spark.checkpoint.dir`` when set, else a checkpoint folder
    the application set on the context. Only a local session may fall back
    to a new temporary folder, registered as the context's checkpoint folder
    so later calls reuse it.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder (for example on HDFS or an "
                "object store) when running on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for staged and intermediate tables."""
    return "/".join([shared_dir(spark), "wardline", *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on its file system."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def materialise(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of ``df`` by writing it as Parquet in the shared folder.

    Used for tables with several consumers (harmonised terms, the patient
    table) and to keep large rule expressions out of downstream plans. The
    plan is computed once (a reliable ``checkpoint()`` computes it twice unless
    cached), and consumers re-read a columnar table with real size
    statistics, so they scan only the columns they use and adaptive
    execution sizes joins from actual bytes. Each call writes a new folder.
    """
    spark = df.sparkSession
    path = work_path(spark, "stages", f"{name}-{uuid.uuid4().hex[:16]}")
    df.write.parquet(path)
    return spark.read.parquet(path)
