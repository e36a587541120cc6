"""Where jobs keep the tables and checkpoints they write.

Outputs go under the session's checkpoint folder (``spark.checkpoint.dir``),
which a cluster points at shared storage. Published tables have a fixed place
there (or the one that ``spark.fareline.tables`` names), so one application
replaces what another published; intermediate tables go to a subfolder that
each application has for itself. Only a local session without the setting gets a fresh
temporary folder; a cluster session without it is an error, since a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

APP_FOLDER = "fareline"


class NoSharedFolder(RuntimeError):
    """Raised when a cluster session names no checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The application's checkpoint folder, set up when a local run lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fareline-"))
    else:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder on shared storage")
    return sc.getCheckpointDir().rstrip("/")


def tables_root(spark: SparkSession) -> str:
    """Where jobs publish their tables, the same for every application with these settings."""
    checkpoint = checkpoint_root(spark)
    shared = spark.conf.get("spark.checkpoint.dir", None)
    return spark.conf.get("spark.fareline.tables", None) or f"{(shared or checkpoint).rstrip('/')}/{APP_FOLDER}-tables"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the application's folder for ``parts``."""
    return "/".join([checkpoint_root(spark), APP_FOLDER, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the application's folder."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])
