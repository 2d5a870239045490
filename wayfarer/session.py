"""Session helpers: a local session for tests and tools, and the shared folders.

Jobs never pick machine-local folders on a cluster.  Lineage cuts and stage
outputs go under the folder the cluster names in ``spark.checkpoint.dir``;
only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.wayfarer.output.dir"


def local_session(cores: int = 8, app: str = "wayfarer", memory: str = "8g") -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", memory)
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the context).
    A local session without one gets a new folder; a cluster session without
    one is a configuration error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        conf = tempfile.mkdtemp(prefix="wayfarer-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_dir(spark: SparkSession, name: str | None = None) -> str:
    """Folder for stage outputs: ``spark.wayfarer.output.dir`` or a folder beside the checkpoints.

    With ``name`` a new, unique sub-folder is returned, so that runs never
    overwrite each other's files.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/outputs"
        spark.conf.set(OUTPUT_DIR_CONF, root)
    if name is None:
        return root
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop ``Path`` and its file system, for listing, existence checks and markers."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(sc._jsc.hadoopConfiguration())


def folder_state(spark: SparkSession, path: str) -> str:
    """Names, sizes and change times of what lies in a folder; it changes when a table there does."""
    folder, files = hadoop_path(spark, path)
    found = files.listStatus(folder) if files.exists(folder) else []
    return ";".join(sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in found))
