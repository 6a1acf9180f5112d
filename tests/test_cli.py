from tablescope import jobs


def test_command_line_runs_a_job(spark, small_dir, capsys):
    assert jobs.main(["table_row_counts", small_dir, "--database", "ods_member", "--show", "3"]) == 0
    out = capsys.readouterr().out
    assert "total_num" in out and "table_name" in out


def test_every_job_takes_spark_and_a_folder():
    import inspect

    for name, fn in jobs.JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] in (["spark", "data_dir"], ["spark", "metastore_dir"]), name
