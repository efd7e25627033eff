"""Session helpers: building a session and finding the shared scratch folder.

All intermediate tables, streaming checkpoints and saved models go under the folder the
cluster names in ``spark.checkpoint.dir``; it must be on storage every executor can reach.
A fresh local folder is created only when that setting is missing (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Bytes of one batch for a Python worker, so that batches of long texts stay small.
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Stream state on disk, so that it may outgrow an executor's heap.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "fathom") -> SparkSession:
    """A session with adaptive execution on; cluster deployments pass their own master."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(BATCH_BYTES_KEY, "16m")
        .config(STATE_STORE_KEY, ROCKSDB_STORE)
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if the session has none."""
    conf = spark.sparkContext.getConf()
    root = spark.conf.get(CHECKPOINT_KEY, None) or conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="fathom-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique (not yet created) folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root}/fathom/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below a data folder holding one parquet table per name."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    return spark.read.parquet(table_path(root, name))
