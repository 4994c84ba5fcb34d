"""Session helpers: a local session for tests and a shared work folder for jobs.

Jobs that write files (staging areas, sinks, checkpoints of streams, cut
lineage) put them below the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder is shared storage every
executor can reach; a machine-local temporary folder would be lost with the
executor that wrote it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sqlweave") -> SparkSession:
    """A local session with the settings the jobs are tested under.

    The UI stays off. A checkpoint folder is created only because none is set
    on a fresh local session.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _context_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, or None."""
    value = _context_dir(spark)
    if value:
        return value
    value = spark.conf.get(CHECKPOINT_CONF, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode.

    On a cluster the folder must be configured, since only shared storage
    survives the loss of an executor; in local mode every task runs on this
    machine, so a fresh temporary folder is safe.
    """
    value = checkpoint_dir(spark)
    if value:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(value)
        except Exception:
            return value
        return _context_dir(spark) or value
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs need a shared folder for staging and checkpoints"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sqlweave-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint folder.

    The folder is not created; writers create it. Each call gives a new path,
    so reruns never collide with files of earlier runs.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/sqlweave-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def staging_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder path for staged rows, removed when the block ends without an error."""
    path = work_dir(spark, name)
    yield path
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a frame reading it back.

    Later steps read the written files instead of recomputing the plan, and a
    lost executor does not send Spark back to the sources.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Target bytes per task: small enough to sort or aggregate in executor memory without heavy spill.
PARTITION_BYTES = 128 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions start at about one per ``partition_bytes`` of input
    (at least two waves of tasks) and AQE coalesces them at run time; AQE
    also splits skewed join partitions. File splits are capped at the same
    size so scan tasks fit in memory too.
    """
    shuffle = max(2 * cores, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
