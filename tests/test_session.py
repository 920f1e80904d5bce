from logweir.session import REQUIRED_CONF, checkpoint_root, prepare_session, work_dir


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x", fresh=True), work_dir(spark, "x", fresh=True)
    assert a.startswith(root) and b.startswith(root) and a != b
    assert work_dir(spark, "y") == f"{root}/logweir/y"


def test_prepared_session_has_the_required_settings(spark):
    prepare_session(spark)
    for key, value in REQUIRED_CONF.items():
        assert spark.conf.get(key) == value
