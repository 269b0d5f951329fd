"""The command-line runner."""

import pytest

from tenantlens.__main__ import jobs, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in jobs():
        assert f"{name}:" in out


def test_runs_a_job_to_parquet(spark, small_dir, tmp_path):
    out = tmp_path / "counts"
    assert main(["principal_access_counts", small_dir, "--output", str(out)], spark=spark) == 0
    assert spark.read.parquet(str(out)).count() > 0


def test_runs_a_storing_job_into_a_namespace(spark, small_dir):
    assert main(["duplicate_connections", small_dir, "--namespace", "cli_audit", "--show", "1"], spark=spark) == 0
    assert spark.catalog.tableExists("cli_audit.duplicate_connections")


def test_a_listing_with_raw_headers_is_stored_first(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("Connection Id,Connection Name,Skip Test Connection\nc1,one,true\nc2,,false\n")
    folder, out = tmp_path / "exports", tmp_path / "out"
    run = ["latest_listing_per_connection", str(folder), "--raw-listing", str(tmp_path / "raw.csv"), "--output", str(out)]
    assert main(run, spark=spark) == 0
    got = spark.read.parquet(str(out)).select("connection_id", "connection_name", "skip_test_connection")
    assert sorted(map(tuple, got.collect())) == [("c1", "one", True), ("c2", None, False)]


def test_unknown_job_is_refused(spark, small_dir):
    with pytest.raises(SystemExit):
        main(["no_such_job", small_dir], spark=spark)
