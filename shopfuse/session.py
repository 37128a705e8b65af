"""Session helpers: building a session and finding shared scratch space.

Jobs that cut lineage or stage data write below the folder that the cluster
names in ``spark.checkpoint.dir``. That folder must be on shared storage; a
machine-local folder is only acceptable when Spark runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "shopfuse",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings this library relies on (AQE, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from the session. Only when it is unset and Spark runs in local
    mode is a fresh local folder chosen (as in tests); on a cluster an unset
    folder is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    local = tempfile.mkdtemp(prefix="shopfuse-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    The rows are written once as a Parquet table in a new folder below
    ``spark.checkpoint.dir`` and read back, so later plans start from a scan
    (with statistics) and a lost executor never forces a recomputation of the
    plan that produced them.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Functions that run inside tasks are shipped by reference, so workers must
    be able to import the package: a zip of it is added to the job's Python
    files, as ``spark-submit --py-files`` would do.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    stage = tempfile.mkdtemp(prefix="shopfuse-pkg-")
    archive = shutil.make_archive(os.path.join(stage, "shopfuse"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="shopfuse")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def table_path(base: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(base, f"{name}.parquet")
