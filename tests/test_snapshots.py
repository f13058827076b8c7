"""Tests for atomic snapshot publishing and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from isobarn.schemas import INPUT_TABLES
from isobarn.session import new_scratch_path, get_checkpoint_dir
from isobarn.sources.snapshots import (
    ConcurrentChangeError,
    Snapshot,
    filter_parts_by_label,
)
from isobarn.sources.tables import read_table, table_path
from tests.compare import values

ID_SCHEMA = {"id": "BIGINT"}


@pytest.fixture
def empty(spark, tmp_path):
    return Snapshot.latest(spark, str(tmp_path / "tables"))


def test_writes_are_visible_only_after_publish_and_old_snapshots_stay_readable(
    spark, empty
):
    first = empty.publish({"a": [empty.write(spark.range(2))]}, {"kept": 1})
    unpublished_part = first.write(spark.range(5, 6))
    assert Snapshot.latest(spark, empty.root) == first

    first.publish({"a": [unpublished_part], "b": first.parts("a")}, {"added": 2})

    latest = Snapshot.latest(spark, empty.root)
    assert (
        values(latest.read("a", ID_SCHEMA), "id"),
        values(latest.read("b", ID_SCHEMA), "id"),
    ) == ([5], [0, 1])
    assert latest.notes == {"kept": 1, "added": 2}
    assert (
        values(first.read("a", ID_SCHEMA), "id"),
        values(first.read("b", ID_SCHEMA), "id"),
    ) == ([0, 1], [])


def test_conflicting_publish_fails_and_leaves_snapshot_unchanged(spark, empty):
    committed = empty.publish({}, {"by": "first"})
    with pytest.raises(ConcurrentChangeError):
        empty.publish({}, {"by": "second"})
    assert Snapshot.latest(spark, empty.root) == committed


def test_tables_are_readable_after_moving_root_directory(spark, empty, tmp_path):
    empty.publish({"a": [empty.write(spark.range(2))]})
    new_root = (tmp_path / "tables").rename(tmp_path / "moved")
    assert values(Snapshot.latest(spark, str(new_root)).read("a", ID_SCHEMA), "id") == [
        0,
        1,
    ]


def test_write_split_labels_parts_by_partition_value(spark, empty):
    parts = empty.write_split(spark.range(5), "if(id < 2, 'low: 0/1', 'high')")
    assert values(
        empty.read_parts(filter_parts_by_label(parts, "low: 0/1"), ID_SCHEMA), "id"
    ) == [0, 1]
    assert empty.write_split(spark.range(0), "'none'") == []


def test_write_split_with_gather_writes_one_file_per_small_partition(spark, empty):
    parts = empty.write_split(spark.range(0, 100, 1, 5), "id % 10", gather="id % 10")
    assert len(empty.read_parts(parts, ID_SCHEMA).inputFiles()) == len(parts) == 10


def test_unused_folders_are_listed_but_not_removed(spark, empty):
    old_part = empty.write(spark.range(1))
    first = empty.publish({"a": [old_part]})
    second = first.publish({"a": first.write_split(spark.range(2), "id")})
    assert second.unused_folders() == [old_part.path]
    assert first.read("a", ID_SCHEMA).count() == 1


def test_work_table_can_be_overwritten_with_data_derived_from_itself(spark, store):
    original_df = store.work.replace("numbers", spark.range(3))
    store.work.replace("numbers", original_df.selectExpr("id * 2 AS doubled"))
    assert values(store.work.read("numbers"), "doubled") == [0, 2, 4]


@pytest.mark.parametrize("table", INPUT_TABLES)
def test_declared_schemas_match_parquet_schemas(spark, sample_data, table):
    assert (
        read_table(spark, sample_data, table).dtypes
        == spark.read.parquet(table_path(sample_data, table)).dtypes
    )


def fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: next(iter(checkpoint_dirs), None)
    )
    context.setCheckpointDir = checkpoint_dirs.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    cluster_session = fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}
    )
    assert new_scratch_path(cluster_session).startswith(
        "hdfs://shared/checkpoints/isobarn-"
    )
    assert new_scratch_path(cluster_session) != new_scratch_path(cluster_session)


def test_checkpoint_dir_defaults_to_temp_dir_only_in_local_mode():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_session("yarn", {}))
    local_session = fake_session("local[2]", {})
    assert Path(get_checkpoint_dir(local_session)).is_dir()
    assert get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)
