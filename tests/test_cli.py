from visitlens.__main__ import jobs, main


def test_every_declared_job_exists_and_takes_a_data_folder():
    import inspect

    found = jobs()
    assert len(found) > 60
    for name, fn in found.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"], name


def test_list_prints_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "user_flow" in out and "streaming_daily_kpis" in out
