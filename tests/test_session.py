"""Where jobs put their files: the shared folder the session names."""

from __future__ import annotations

import pytest

from salesmart.session import SHUFFLE_CONF, new_run_dir, shared_dir, size_shuffles
from salesmart.sources.tables import read_sources


def test_run_folders_sit_under_the_shared_folder(spark):
    base = shared_dir(spark)
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        assert base == named.rstrip("/")
    run = new_run_dir(spark, "job")
    assert run.startswith(f"{base}/salesmart/job-")
    assert new_run_dir(spark, "job") != run


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder + "/run"


class _Session:
    """Stands in for a session that names no checkpoint folder."""

    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_session_without_a_folder_gets_one_and_keeps_it():
    session = _Session("local[2]")
    first = shared_dir(session)
    assert first.endswith("/run")
    assert shared_dir(session) == first


def test_cluster_session_without_a_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session("yarn"))


def test_open_shuffle_sizes_are_set_and_given_ones_kept(spark):
    size, number, split, partitions = *SHUFFLE_CONF, "spark.sql.shuffle.partitions"
    session = spark.newSession()
    for key in (size, number, split, partitions):
        session.conf.unset(key)
    session.conf.set(partitions, "300")
    size_shuffles(session)
    assert session.conf.get(size) == SHUFFLE_CONF[size] and session.conf.get(number, None) is None
    session.conf.unset(partitions)
    session.conf.set(size, "32m")
    read_sources(session, "nowhere")
    assert session.conf.get(size) == "32m" and session.conf.get(split) == "8m" and session.conf.get(number) == SHUFFLE_CONF[number]
