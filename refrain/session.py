"""Session helpers: a tuned local session and the shared work folder.

Jobs that write tables put them under the checkpoint folder the cluster names
in ``spark.checkpoint.dir`` (or the one set on the SparkContext), so every
executor sees the same files and a lost executor never loses a hand-off.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A local session configured like a small cluster: AQE on, UI off, UTC."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("refrain")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stored pages can be large; smaller Arrow batches bound the memory of
        # the Python workers that parse them.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.driver.memory", "8g")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Prefers the folder set on the SparkContext (which ``spark.checkpoint.dir``
    also sets at start-up), then the configuration value. Only a local-mode
    session without either gets a fresh folder of its own.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory and spark.sparkContext.master.startswith("local"):
        # A single-machine session has one file system, so a local folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="refrain-checkpoint-"))
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return directory.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """The stable shared folder for written tables.

    ``spark.checkpoint.dir`` when configured; otherwise the folder given to
    ``setCheckpointDir`` (the parent of the context's own sub-folder). Unlike
    the context's checkpoint sub-folder it survives a restart of the
    application, so an interrupted job finds its progress again.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        checkpoint_root(spark)
        return configured.rstrip("/")
    return checkpoint_root(spark).rsplit("/", 1)[0]


def output_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A stable folder for one job's written tables.

    The folder depends on the job and the input folder only, so a rerun
    overwrites the same table instead of adding a second copy, and a restart
    continues from the progress recorded there.
    """
    suffix = hashlib.sha1((base or "").encode()).hexdigest()[:10]
    return f"{work_root(spark)}/refrain/{job}/{suffix}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A folder used by one run only (scratch hand-offs)."""
    return f"{checkpoint_root(spark)}/refrain/{job}/run-{uuid.uuid4().hex[:12]}"
