from reelmine.session import new_run_dir, shared_dir


def test_run_dirs_are_new_and_below_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/reelmine/job/") and b.startswith(f"{root}/reelmine/job/")
