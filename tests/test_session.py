from tablescope import session


def test_checkpoint_dir_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert session.checkpoint_dir(spark) == configured.rstrip("/")


def test_job_dirs_are_stable_and_fresh_dirs_are_new(spark):
    a = session.job_dir(spark, "job", "/data/x")
    assert a == session.job_dir(spark, "job", "/data/x/")
    assert a != session.job_dir(spark, "job", "/data/y")
    assert session.fresh_dir(spark, "job") != session.fresh_dir(spark, "job")
    assert a.startswith(session.work_dir(spark, "job"))
