"""Session helpers: a configured local session and the shared work folder.

Jobs that must cut lineage or persist intermediate tables write under the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must point
at shared storage; the helpers read it from the session and only fall back to
a fresh local folder when the session runs in local mode and nothing is set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8,
    app: str = "clickwise",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session tuned for small runs: AQE on, UI off, UTC session zone."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode session
    without the setting gets a new folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # The context appends a random sub-folder; its parent is the root.
            return current.rstrip("/").rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="clickwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, e.g. ``work_path(spark, 'features', run)``."""
    return "/".join([checkpoint_root(spark), "clickwise", *parts])


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def ensure_parent(path: str) -> None:
    if is_local_path(path):
        os.makedirs(os.path.dirname(path.replace("file:", "", 1)), exist_ok=True)
