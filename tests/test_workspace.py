from marketfeed.workspace import new_run_folder, shared_root


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a = new_run_folder(spark, "job")
    b = new_run_folder(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured
