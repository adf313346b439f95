"""Session helpers: a local session for development and the shared store folder.

Jobs that cut lineage or store tables write under the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

#: Keeps the state of streams on disk instead of in the executors' memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "annalist") -> SparkSession:
    """A local session configured like the cluster: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh scratch folder only for an unset local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="annalist-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_root(spark: SparkSession, source_dir: str) -> str:
    """Folder for the tables the jobs write, one per source folder.

    It lives beside the checkpoints in the shared folder, and is named after
    the source so that runs over different inputs never mix partitions.
    """
    base = checkpoint_root(spark)
    # The checkpoint folder is a per-application subfolder; keep tables one
    # level up so that a rerun in a new application finds them again.
    parent = base.rsplit("/", 1)[0] if re.search(r"/[0-9a-f-]{36}$", base) else base
    from annalist import __version__

    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", source_dir.rstrip("/").rsplit("/", 1)[-1])
    # Tables written by another library version are never resumed from.
    digest = hashlib.sha1(f"{source_dir}|{__version__}".encode()).hexdigest()[:10]
    return f"{parent}/annalist-tables/{tag}-{digest}"
