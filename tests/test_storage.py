"""Tests for the storage layer: tables, lakes and scratch space."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedmill.operators import execution
from feedmill.schemas import BIGINT, INT, STRING, record
from feedmill.sources import lake as lakes
from feedmill.sources.lake import Lake
from feedmill.sources.scratch import Scratch, get_shared_root
from feedmill.sources.tables import Table, TableSpec
from tests.support.results import (
    list_data_files,
    get_query_plan,
    settings,
    collect_sorted,
)
from tests.support.rows import make_df_from_tuples

NOTES_SPEC = TableSpec(
    "things", "notes", record(id=STRING, text=STRING, day=INT), ("day",)
)


def make_notes_df(spark, *rows):
    return make_df_from_tuples(spark, "id string, text string, day int", rows)


@pytest.fixture
def table(spark, lake) -> Table:
    notes_table = lake.open(NOTES_SPEC)
    notes_table.append(make_notes_df(spark, ("a", "one", 1), ("b", "two", 2)))
    return notes_table


def test_appends_match_columns_by_name_and_are_visible_to_sql(spark, table):
    table.append(
        make_df_from_tuples(
            spark, "day int, extra int, text string, id string", [(3, 0, "three", "c")]
        )
    )
    expected = [("a", "one", 1), ("b", "two", 2), ("c", "three", 3)]
    assert (
        collect_sorted(spark.sql(f"SELECT * FROM {table.name}"))
        == collect_sorted(table.read())
        == expected
    )


def test_read_lists_only_requested_partitions(table):
    assert len(table.read([(2,), (9,)]).inputFiles()) == 1
    assert collect_sorted(table.read([(2,), (9,)])) == [("b", "two", 2)]
    assert collect_sorted(table.read([(9,)])) == collect_sorted(table.read([])) == []


def test_missing_keys_are_checked_per_partition(spark, table):
    incoming_df = make_notes_df(
        spark, ("a", "newer", 1), ("a", "elsewhere", 2), ("c", "x", 1), ("c", "y", 1)
    )
    assert collect_sorted(table.missing(incoming_df, ["id"])) == [
        ("a", "elsewhere", 2),
        ("c", "x", 1),
        ("c", "y", 1),
    ]


def test_small_batch_prefilters_large_table_with_semi_join(spark, table, monkeypatch):
    table.append(
        spark.range(50_000).selectExpr(
            "sha2(string(id), 256) AS id", "'' AS text", "1 AS day"
        )
    )
    monkeypatch.setattr(execution, "SMALL_INPUT_BYTES", 100_000)
    missing_df = table.missing(
        make_notes_df(spark, ("a", "newer", 1), ("c", "new", 1)), ["id"]
    )
    assert "LeftSemi" in get_query_plan(missing_df)
    assert collect_sorted(missing_df) == [("c", "new", 1)]


def test_large_write_splits_skewed_partition_into_multiple_files(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(execution, "SMALL_INPUT_BYTES", 0)
    ids_df = spark.range(60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "sha2(string(id), 256) AS id", "'' AS text", "int(id DIV 60000) AS day"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        lake.open(NOTES_SPEC).append(skewed_df)
    assert len(list_data_files(lake.table(NOTES_SPEC))) > 1


def test_unregistered_partitions_are_visible_after_recovery(spark, table):
    table.write_files(make_notes_df(spark, ("c", "three", 3)))
    files = list_data_files(table)
    assert table.read_registered().count() == 2
    for _ in range(2):
        table.recover_partitions()
        assert table.read_registered().count() == 3
    assert list_data_files(table) == files


@pytest.mark.parametrize("write", [Table.append, Table.write_files])
def test_write_does_not_commit_task_output_from_killed_job(spark, table, write):
    table_dir = Path(table.folder.path.removeprefix("file:"))
    shutil.copytree(
        table_dir / "day=1",
        table_dir / "_temporary/0/task_202401010000_0001_m_000000/day=7",
    )
    write(table, make_notes_df(spark, ("c", "three", 3)))
    assert collect_sorted(table.read()) == [
        ("a", "one", 1),
        ("b", "two", 2),
        ("c", "three", 3),
    ]


def test_rewrite_can_move_rows_and_empty_source_partition(table):
    table.rewrite(table.read([(1,)]).withColumn("day", F.lit(3)), replaced=[(1,)])
    assert (
        collect_sorted(table.read_registered())
        == collect_sorted(table.read())
        == [("a", "one", 3), ("b", "two", 2)]
    )


def test_rewrite_failure_during_staging_leaves_table_unchanged(lake, table):
    with pytest.raises(Exception, match="stopped"):
        table.rewrite(
            table.read().withColumn("text", F.raise_error("stopped").cast("string"))
        )
    assert collect_sorted(lake.open(NOTES_SPEC).read()) == [
        ("a", "one", 1),
        ("b", "two", 2),
    ]


def test_rewrite_interrupted_after_deleting_files_is_applied_exactly_once(
    spark, lake, table, monkeypatch
):
    def truncate_and_fail(self, *_args):
        self.truncate()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_apply_rewrite", truncate_and_fail)
        table.rewrite(table.read().withColumn("text", F.upper("text")))
    assert table.read().isEmpty()

    lake.open(NOTES_SPEC).append(make_notes_df(spark, ("c", "later", 1)))
    assert collect_sorted(lake.open(NOTES_SPEC).read()) == [
        ("a", "ONE", 1),
        ("b", "TWO", 2),
        ("c", "later", 1),
    ]


def test_truncate_preserves_schema_and_drop_preserves_data_files(spark, lake, table):
    for _ in range(2):
        table.drop()
    assert not spark.catalog.tableExists(table.name)
    assert lake.open(NOTES_SPEC).read_registered().count() == 2

    table.truncate()
    assert table.read_registered().columns == NOTES_SPEC.schema.names
    assert lake.open(NOTES_SPEC).read_registered().isEmpty()


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_keyed_table_batch_replay_is_idempotent_after_compaction(
    spark, lake, partition_by
):
    schema = record(id=STRING, amount=BIGINT, **dict.fromkeys(partition_by, INT))
    counts_table = lake.open(
        TableSpec("things", "counts", schema, partition_by, key=("id",))
    )

    def add_batch(batch_id: int, **deltas: int) -> None:
        deltas_df = make_df_from_tuples(
            spark, "id string, amount long", deltas.items()
        ).withColumn("day", F.lit(1))
        with Scratch(spark, "test") as scratch:
            counts_table.add(batch_id, deltas_df, scratch)

    add_batch(0, a=1, b=2, c=3)
    add_batch(1, a=1, b=-2)
    add_batch(2, a=1, c=-3)
    counts_table.fold(2, [(1,)])
    add_batch(2, a=1, c=-3)
    assert collect_sorted(counts_table.read_registered(), "id", "amount") == [("a", 3)]
    assert (
        counts_table.log.read().count(),
        len(list_data_files(counts_table.log)),
    ) == (4, 1)


def test_sandbox_databases_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(lakes, "_sandboxes", [])
    sandbox = Lake.sandbox(spark)
    sandbox.open(NOTES_SPEC)
    lakes.drop_sandboxes()
    assert not spark.catalog.databaseExists(f"{sandbox.name}_things")


def test_lake_path_supports_special_characters(spark, tmp_path):
    table = Lake(spark, str(tmp_path / "it's a lake=1"), "awkward_path").open(
        NOTES_SPEC
    )
    table.append(make_notes_df(spark, ("a", "one", 1)))
    assert (
        collect_sorted(table.read())
        == collect_sorted(table.read_registered())
        == [("a", "one", 1)]
    )


def test_lake_name_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError):
        Lake(spark, str(tmp_path), "a; b")


def test_duplicate_lake_name_is_rejected(spark, lake, table, tmp_path):
    with pytest.raises(ValueError, match="another name"):
        Lake(spark, str(tmp_path / "other"), lake.name).open(table.spec)


def test_newest_model_returns_latest_complete_version(lake):
    def make_save_fn(content):
        def save(model_dir):
            path = Path(model_dir.removeprefix("file:"))
            path.mkdir(parents=True)
            (path / "weights").write_text(content)

        return save

    with pytest.raises(FileNotFoundError):
        lake.newest_model("model")
    lake.publish_model("model", make_save_fn("old"))
    lake.publish_model("model", make_save_fn("new"))
    with pytest.raises(TypeError):
        lake.publish_model("model", make_save_fn(None))
    assert (
        Path(lake.newest_model("model").removeprefix("file:"), "weights").read_text()
        == "new"
    )


def test_scratch_uses_shared_root_and_cleans_up_only_its_own_directory(spark):
    with Scratch(spark, "test") as other_scratch:
        with Scratch(spark, "test") as scratch:
            stored_df, matching_count = scratch.store_counted(
                spark.range(5), F.col("id") > 2
            )
            assert (stored_df.count(), matching_count) == (5, 2)
            assert get_shared_root(spark).removeprefix("file:") in scratch.path
        assert not scratch.exists()
        assert other_scratch.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster:7077", "local-cluster[2,1,1024]"]
)
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(stub_session)
