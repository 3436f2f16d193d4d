from pathlib import Path

import pytest

from odograph.cli import main
from odograph.config import Config
from odograph.jobs.spool import Spool
from odograph.plans import catalog
from odograph.retries import RetryPolicy
from odograph.sources.brokers import KafkaBroker
from odograph.sources.tables import read_table
from tests.builders import reports

EXAMPLE_CONFIG_PATH = str(Path(__file__).parents[1] / "config.example.toml")


@pytest.fixture
def data_dir(spark, data_root):
    return f"{data_root}/sf0.001"


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines] == list(catalog.queries())


def test_query_and_sql_view_have_same_row_count(spark, data_dir, tmp_path, capsys):
    main(["query", "trip_stats", data_dir, "--output", f"{tmp_path}/stats"])
    main(["sql", data_dir, "SELECT count(*) AS trips FROM trip_lines"])
    assert (
        f" {spark.read.parquet(f'{tmp_path}/stats').count()}|"
        in capsys.readouterr().out
    )


def test_example_config_runs_client_ingest_and_drain_commands(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv("FLEET_HOME", str(tmp_path))
    main(["client", EXAMPLE_CONFIG_PATH, data_dir, f"{tmp_path}/client"])
    sent_count = int(capsys.readouterr().out.split()[1])
    main(["ingest", EXAMPLE_CONFIG_PATH])
    assert spark.read.parquet(f"{tmp_path}/server/points").count() == sent_count > 0

    Spool(spark, f"{tmp_path}/spool").append(
        read_table(spark, data_dir, "spool_entries")
    )
    main(["drain", EXAMPLE_CONFIG_PATH, data_dir, f"{tmp_path}/spool"])
    assert "remaining" in capsys.readouterr().out


def test_live_client_prints_every_point_when_verbose(spark, data_dir, tmp_path, capsys):
    (tmp_path / "job.toml").write_text(f'[broker]\npath = "{tmp_path}/topics"')
    reports(spark, [{}] * 30).write.parquet(f"{tmp_path}/inbox/first")
    main(
        [
            "live",
            f"{tmp_path}/job.toml",
            data_dir,
            f"{tmp_path}/inbox",
            f"{tmp_path}/client",
            "--verbose",
        ]
    )
    assert (
        capsys.readouterr().out.count('{"tripId":')
        == spark.read.parquet(f"{tmp_path}/topics").count()
        == 30
    )


def test_loads_kafka_and_database_settings(spark, tmp_path, monkeypatch):
    # The hostnames and password are dummy values.
    monkeypatch.setenv("FLEET_DB_PASSWORD", "not-a-secret")
    (tmp_path / "job.toml").write_text("""
        broker = { servers = "kafka.invalid:9092" }
        [ingest]
        topic = "points"
        target = "/data/server"
        database = { url = "jdbc:mariadb://db.invalid/fleet", password = "${FLEET_DB_PASSWORD}" }
    """)
    settings = Config.load(f"{tmp_path}/job.toml").ingest(spark)
    assert isinstance(settings.source, KafkaBroker)
    assert settings.restarts == RetryPolicy(times=3, delay_s=10)
    assert (settings.database.batch_rows, settings.database.retries.times) == (100, 5)
    assert settings.database.password == "not-a-secret"
    assert "not-a-secret" not in repr(settings)


@pytest.mark.parametrize(
    ("section", "complaint"),
    [
        ('topic = "t"', "target"),
        ('topic = "t"\ntarget = "x"\ncolour = 1', "colour"),
        ('topic = "${NOT_SET}"', "NOT_SET"),
    ],
)
def test_invalid_config_fails_before_job_starts(
    spark, tmp_path, capsys, section, complaint
):
    (tmp_path / "job.toml").write_text(
        f'[broker]\npath = "{tmp_path}"\n[ingest]\n{section}'
    )
    with pytest.raises(SystemExit):
        main(["ingest", f"{tmp_path}/job.toml"])
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    ("name", "complaint"),
    [("trip_sumary", "trip_summary"), ("trip_stats", "PATH_NOT_FOUND")],
)
def test_unknown_query_or_missing_path_reports_error(
    spark, tmp_path, capsys, name, complaint
):
    with pytest.raises(SystemExit):
        main(["query", name, str(tmp_path)])
    assert complaint in capsys.readouterr().err
