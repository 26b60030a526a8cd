import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from flightmart import cli
from flightmart.operators.sizing import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from flightmart.session import build_session
from flightmart.sources.tables import Sources
from flightmart.sources.warehouse import LoadTransaction, Warehouse
from tests.datasets import messy_tables, small_airline_tables
from tests.support import SimulatedCrash, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Fixed overhead dominates on tiny tables: plan descriptions, per-session class loading and checksum writes.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "1",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1",
        # Use a time zone with DST to catch timestamp arithmetic that does not stay in local time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session that forces large-table code paths by disabling broadcasts and lowering the hot-key threshold."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, -1)
    session.conf.set(HOT_KEY_ROWS_SETTING, 10)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory):
    return Sources(
        spark, write_tables(tmp_path_factory.mktemp("messy"), messy_tables(seed=1))
    )


@pytest.fixture(scope="session")
def small_airline(spark, tmp_path_factory):
    return Sources(
        spark,
        write_tables(tmp_path_factory.mktemp("small_airline"), small_airline_tables()),
    )


@pytest.fixture
def command(spark, warehouse, monkeypatch, capsys):
    """Return a function that runs a CLI command against the warehouse and parses the printed table into rows."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(name, *args):
        cli.main(
            [
                name,
                *map(str, args),
                *([] if name == "query" else ["--warehouse", warehouse.location]),
            ]
        )
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.split("|")[1:-1]] for line in table_lines[1:]
        ]

    return run_command


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Return a context manager that injects a crash right after a table is written and asserts that the job fails."""

    @contextmanager
    def inject_crash(table, error=SimulatedCrash):
        original_written_folders = LoadTransaction._written_folders

        def crash_on_target_table(load, written_table, *args):
            if written_table is table:
                raise SimulatedCrash
            return original_written_folders(load, written_table, *args)

        with monkeypatch.context() as patch, pytest.raises(error):
            patch.setattr(LoadTransaction, "_written_folders", crash_on_target_table)
            yield

    return inject_crash
