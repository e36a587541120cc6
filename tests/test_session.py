"""Where jobs put their tables."""

from __future__ import annotations

import pytest

from fareline import session


def test_work_dirs_sit_under_the_sessions_checkpoint_folder(spark):
    root = session.checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert root.replace("file:", "").startswith(configured)
    assert session.work_dir(spark, "gold", "t") == f"{root}/fareline/gold/t"
    assert session.fresh_dir(spark, "x") != session.fresh_dir(spark, "x")


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    master = "spark://cluster:7077"

    def getCheckpointDir(self):
        return None

    def setCheckpointDir(self, path):
        raise AssertionError("no folder may be chosen for a cluster")


class _ClusterSession:
    # A stand-in for a cluster session that names no checkpoint folder.
    sparkContext = _Context()
    conf = _Conf()


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(session.NoSharedFolder):
        session.checkpoint_root(_ClusterSession())
