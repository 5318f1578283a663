"""The shared work folder when the session names none."""

import pytest

from finpanel.session import work_dir


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, d):
        self.dir = d + "/ctx"


class _Session:
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_session_gets_its_own_folder():
    s = _Session("local[4]")
    first = work_dir(s)
    assert first.endswith("/ctx") and work_dir(s) == first


def test_cluster_session_must_name_a_shared_folder():
    with pytest.raises(RuntimeError):
        work_dir(_Session("yarn"))
