import pytest

from tallyho.session import new_run_dir, scratch_root


class FakeContext:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class FakeSession:
    def __init__(self, context):
        self.sparkContext = context


def test_a_set_checkpoint_dir_is_used_as_is():
    session = FakeSession(FakeContext("yarn", "hdfs:///shared/ck/"))
    assert scratch_root(session) == "hdfs:///shared/ck"
    assert new_run_dir(session, "ingest").startswith("hdfs:///shared/ck/tallyho/ingest-")


def test_a_cluster_without_checkpoint_dir_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(FakeSession(FakeContext("yarn")))


def test_a_local_session_gets_its_own_folder_once():
    context = FakeContext("local[2]")
    first = scratch_root(FakeSession(context))
    assert first and scratch_root(FakeSession(context)) == first
