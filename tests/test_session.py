import os

from quarry.session import checkpoint_dir, ensure_checkpoint_dir, fresh_work_dir


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = ensure_checkpoint_dir(spark)
    assert root and checkpoint_dir(spark) == root
    first, second = fresh_work_dir(spark, "job"), fresh_work_dir(spark, "job")
    assert first != second
    for folder in (first, second):
        assert folder.startswith(root.rstrip("/") + "/job-")
        local = folder.removeprefix("file:")
        assert os.path.isdir(local) and os.listdir(local) == []
