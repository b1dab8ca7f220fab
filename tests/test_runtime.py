"""Session helpers: working folders under the checkpoint root, markers and listings."""

import os
import tempfile

from digitspark import runtime


def test_work_dirs_live_under_the_checkpoint_root(spark):
    root = runtime.checkpoint_root(spark)
    a = runtime.new_work_dir(spark, "job")
    b = runtime.new_work_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/digitspark/job-") and b.startswith(root + "/digitspark/job-")


def test_markers_and_listing():
    folder = tempfile.mkdtemp(prefix="rt-")
    os.makedirs(os.path.join(folder, "x"))
    os.makedirs(os.path.join(folder, "y"))
    runtime.write_marker(os.path.join(folder, "x"), "_DONE")
    assert runtime.exists(os.path.join(folder, "x", "_DONE"))
    assert not runtime.exists(os.path.join(folder, "y", "_DONE"))
    assert runtime.list_dirs(folder) == ["x", "y"]
    assert runtime.list_dirs(os.path.join(folder, "missing")) == []
    assert runtime.exists("file:" + folder)


def test_recommended_conf(spark):
    runtime.apply_recommended_conf(spark)
    for key, value in runtime.RECOMMENDED_CONF.items():
        assert spark.conf.get(key) == value
