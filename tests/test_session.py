"""Where jobs keep their tables: the session's shared folder, or a private one for local runs."""

from __future__ import annotations

import pytest

from sportmeter.session import shared_root


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self._dir = checkpoint

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path + "/ctx"


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise AssertionError("core settings cannot be changed at runtime")


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_uses_the_configured_shared_folder():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/x/"})
    assert shared_root(s) == "hdfs:///shared/x"


def test_uses_the_context_checkpoint_folder():
    assert shared_root(_Session("yarn", checkpoint="s3://bucket/ck")) == "s3://bucket/ck"


def test_local_session_without_one_gets_a_private_folder():
    s = _Session("local[4]")
    root = shared_root(s)
    assert root.endswith("/ctx") and shared_root(s) == root


def test_cluster_session_without_one_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_Session("spark://master:7077"))
