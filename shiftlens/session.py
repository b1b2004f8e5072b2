"""Session helpers: building a session for jobs and tests, and finding shared storage.

Jobs that write tables (drift logs, quarantines, saved models, stream state)
put them under the folder named by ``spark.checkpoint.dir``, which on a cluster
is shared storage every executor can reach.  The setting is read from the
session; it is only set here when a caller builds a fresh session and passes
one explicitly (as tests do).
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app: str = "shiftlens",
    master: str | None = None,
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Times in the data are UTC, so the session zone is UTC.  Adaptive execution
    stays on: it coalesces small shuffle partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Make the session zone UTC: input times are UTC and text output is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``.

    When the setting is absent, a single-machine session (master ``local``)
    gets a fresh folder of its own, recorded in the setting; any other session
    raises, since a machine-local folder is not reachable from a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            path = None
    if not path:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
            )
        path = tempfile.mkdtemp(prefix="shiftlens-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shiftlens/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder under the shared folder that all runs of ``job`` over one ``data_dir`` have in common."""
    return f"{shared_dir(spark)}/shiftlens/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder as a table, of which readers take only the columns they need."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    spark = df.sparkSession
    shared_dir(spark)  # fail early with a clear message
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(shared_dir(spark))
    except Exception:
        pass
    return df.checkpoint(eager=True)
