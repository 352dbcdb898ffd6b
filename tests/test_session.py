"""The checkpoint folder comes from the session; only local mode gets a folder of its own."""

import os

import pytest

from attritionlab.session import checkpoint_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = path


class _Session:
    """A stand-in with the few session members the helper reads."""

    def __init__(self, master, conf=None, current=None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf or {})


def test_cluster_without_checkpoint_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(_Session("yarn"))


def test_configured_folder_is_used_on_a_cluster():
    session = _Session("spark://head:7077", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert checkpoint_dir(session) == "hdfs:///shared/ckpt"


def test_registered_folder_wins():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///other"}, current="hdfs:///ckpt")
    assert checkpoint_dir(session) == "hdfs:///ckpt"


def test_local_mode_gets_a_fresh_folder():
    path = checkpoint_dir(_Session("local[2]"))
    assert os.path.isdir(path)
