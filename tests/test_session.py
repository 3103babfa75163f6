"""Where jobs keep checkpoints: the session's setting, a local fallback, never a guess on a cluster."""

import pytest

from dropline.session import checkpoint_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.applicationId = "app-" + master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """A stand-in session exposing only what checkpoint_root reads."""

    def __init__(self, value, master):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_uses_the_configured_folder():
    s = _Session("/shared/ckpt", "spark://cluster:7077")
    assert checkpoint_root(s) == "/shared/ckpt"
    assert s.sparkContext.dir == "/shared/ckpt/rdd"


def test_local_fallback_is_stable_within_an_application():
    s = _Session(None, "local[2]")
    first = checkpoint_root(s)
    assert checkpoint_root(s) == first


def test_cluster_without_setting_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(None, "yarn"))
