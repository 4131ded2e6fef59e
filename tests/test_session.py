"""Where stored tables go: the session's shared folder, never a local guess."""

from __future__ import annotations

import pytest

from vitrine.session import new_run_dir, shared_dir
from vitrine.sources.store import ResultStore


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        if key in self.values:
            return self.values[key]
        if default is not None or key in ("spark.checkpoint.dir",):
            return default
        raise KeyError(key)


class _Context:
    def __init__(self, master, checkpoint=None, conf=None):
        self.master = master
        self._checkpoint = checkpoint
        self._conf = _Conf(conf or {})
        self.set_to = None

    def getCheckpointDir(self):
        return self._checkpoint

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, value):
        self.set_to = value
        self._checkpoint = value


class _Session:
    def __init__(self, context):
        self.sparkContext = context
        self.conf = _Conf({})


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_dir(_Session(_Context("yarn")))


def test_configured_folder_is_used_as_is():
    ctx = _Context("yarn", conf={"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert shared_dir(_Session(ctx)) == "hdfs://nn/shared/ckpt"
    assert ctx.set_to == "hdfs://nn/shared/ckpt/"


def test_local_session_gets_a_folder_of_its_own():
    ctx = _Context("local[2]")
    folder = shared_dir(_Session(ctx))
    assert folder and ctx.set_to == folder


def test_runs_never_share_a_folder(spark):
    assert new_run_dir(spark, "x") != new_run_dir(spark, "x")


def test_another_reader_sees_the_newest_commit(spark):
    store = ResultStore.create(spark, "test-reader")
    store.publish("t", spark.createDataFrame([(1,)], "v int"))
    store.publish("t", spark.createDataFrame([(2,)], "v int"))
    other = ResultStore(spark, store.root)
    assert [r["v"] for r in other.read("t").collect()] == [2]
    assert other.current_path("missing") is None
