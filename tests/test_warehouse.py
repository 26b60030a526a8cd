from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from flightmart.folders import ScratchDir, materialize
from flightmart.schema.table import Table, required
from flightmart.sources.warehouse import (
    INITIAL_WATERMARK,
    ConcurrentLoadError,
    Warehouse,
)
from tests.support import rows

SALES = Table(
    "sales",
    "A table for the tests.",
    {
        "id": required("int"),
        "month": required("int"),
        "amount": required("smallint", default=0),
    },
    key=("id",),
    month="month",
)
NOTES = Table("notes", "Another table for the tests.", {"id": required("int")})


@pytest.fixture
def sales(spark):
    return lambda *values: spark.sql(
        f"VALUES {', '.join(map(str, values))} AS (id, month, amount)"
    )


@pytest.fixture
def loaded(warehouse, sales):
    with warehouse.load() as load:
        load.replace(
            SALES,
            sales((1, 201501, 10), (2, 201501, 20), (3, 201502, 30), (4, 201503, 40)),
        )
    return warehouse


def list_parquet_files(warehouse):
    return set(Path(warehouse.location).rglob("*.parquet"))


def test_new_warehouse_has_empty_typed_tables(warehouse):
    assert warehouse.read(SALES).dtypes == list(SALES.types.items())
    assert rows(warehouse.read(SALES, months=[201501])) == []
    assert warehouse.snapshot().mark(SALES) == INITIAL_WATERMARK


def test_writes_are_visible_only_within_load_until_commit(loaded, sales):
    earlier_snapshot = loaded.snapshot()
    with loaded.load() as load:
        assert rows(load.append(SALES, sales((5, 201501, 50))), "id") == [(5,)]
        assert (load.read(SALES).count(), loaded.read(SALES).count()) == (5, 4)
    assert (
        earlier_snapshot.read(SALES).count(),
        Warehouse(loaded.spark, loaded.location).read(SALES).count(),
    ) == (4, 5)


def test_failed_load_publishes_no_rows_or_watermarks(loaded, sales, stop_after_writing):
    entries_before = loaded.snapshot().entries
    with stop_after_writing(NOTES), loaded.load() as load:
        load.replace(SALES, sales((9, 201512, 1)))
        load.set_mark(SALES, datetime(2016, 1, 1))
        load.replace(NOTES, sales((9, 201512, 1)))
    assert loaded.snapshot().entries == entries_before
    assert loaded.read(SALES).count() == 4


def test_concurrent_loads_conflict_only_on_same_table(loaded, sales):
    with loaded.load() as outer_load:
        outer_load.append(SALES, sales((5, 201501, 1)))
        with loaded.load() as inner_load:
            inner_load.append(NOTES, sales((6, 0, 0)))
    with pytest.raises(ConcurrentLoadError), loaded.load() as outer_load:
        outer_load.append(NOTES, sales((7, 0, 0)))
        with loaded.load() as inner_load:
            inner_load.append(NOTES, sales((8, 0, 0)))
    assert (loaded.read(SALES).count(), rows(loaded.read(NOTES))) == (5, [(6,), (8,)])


def test_scratch_data_uses_checkpoint_dir_and_cleanup_preserves_other_dirs(
    spark, tmp_path
):
    session = spark.newSession()
    checkpoint_dir = tmp_path / "shared"
    (checkpoint_dir / "someone_elses").mkdir(parents=True)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(checkpoint_dir))
    with Warehouse(session, str(tmp_path / "warehouse")).load() as load:
        assert (
            checkpoint_dir
            in Path(urlparse(load.stage(session.range(3)).inputFiles()[0]).path).parents
        )
    assert [path.name for path in checkpoint_dir.iterdir()] == ["someone_elses"]
    assert str(checkpoint_dir) in materialize(session.range(3)).inputFiles()[0]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchDir(SimpleNamespace(conf={}, sparkContext=spark_context))
