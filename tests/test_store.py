"""Test store commits and scratch space management."""

from types import SimpleNamespace

import pytest

from stayledger.filesystem import Location
from stayledger.sinks import store as store_module
from stayledger.sinks.scratch import (
    releasing_stages,
    new_scratch_folder,
    get_shared_folder,
    stage,
    stage_result,
)
from stayledger.sinks.store import Store
from tests.support.compare import assert_same_rows
from tests.support.files import power_cut, snapshot_mtimes


@pytest.fixture
def pairs(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key string, value int"
    ).coalesce(1)


def test_upserts_and_deletes_affect_only_previously_committed_rows(
    spark, tmp_path, pairs
):
    store = Store(spark, str(tmp_path))
    with store.commit() as commit:
        commit.append("t", pairs(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    with store.commit() as commit:
        commit.upsert("t", pairs(("a", 2), (None, 2)), ["key"])
        commit.remove("t", pairs(("b", 0), ("c", 0)).select("key"))
    with store.commit(step=3) as commit:
        commit.append("t", pairs(("b", 3)))

    reopened = Store(spark, str(tmp_path))
    assert reopened.progress("step") == 3
    assert_same_rows(reopened.read("t"), [("a", 2), ("b", 3), (None, 2)])


@pytest.mark.parametrize("filter_words", [1, 1 << 21])
def test_reads_are_exact_despite_key_filter_false_positives(
    spark, tmp_path, pairs, settings, monkeypatch, filter_words
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        "stayledger.operators.key_filter.MAX_BROADCAST_ROWS", filter_words
    )
    store = Store(spark, str(tmp_path))
    keys = [None, *map(str, range(300))]
    for value, changed_keys in enumerate([keys, keys[::3]]):
        with store.commit() as commit:
            commit.upsert("t", pairs(*((key, value) for key in changed_keys)), ["key"])
    expected = [(key, int(key in keys[::3])) for key in keys]
    assert_same_rows(store.read("t"), expected)
    assert_same_rows(
        store.read("t", matching=pairs(*expected[:40] * 2).select("key")), expected[:40]
    )


def test_interrupted_commit_is_not_visible(spark, tmp_path, pairs):
    with Store(spark, str(tmp_path)).commit(step=1) as commit:
        commit.append("t", pairs(("a", 1)))
    with power_cut(), Store(spark, str(tmp_path)).commit(step=2) as commit:
        commit.replace("t", pairs(("b", 2)))
        commit.append("u", pairs(("c", 2)))

    store = Store(spark, str(tmp_path))
    assert (store.tables(), store.progress("step")) == (["t"], 1)
    assert_same_rows(store.read("t"), [("a", 1)])
    with pytest.raises(LookupError, match="no table u"):
        store.read("u")


def test_commit_from_stale_writer_is_rejected(spark, tmp_path, pairs):
    first_writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    with first_writer.commit() as commit:
        commit.append("t", pairs(("a", 1)))
    with pytest.raises(FileExistsError), stale_writer.commit() as commit:
        commit.append("t", pairs(("b", 1)))
    assert_same_rows(Store(spark, str(tmp_path)).read("t"), [("a", 1)])


def test_repeated_upserts_trigger_compaction_without_deleting_files(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_REMOVALS", 2)
    store = Store(spark, str(tmp_path))
    for value in range(4):
        mtimes_before = snapshot_mtimes(tmp_path)
        with store.commit() as commit:
            commit.upsert("t", pairs(("same", value), (str(value), value)), ["key"])
        assert mtimes_before.items() <= snapshot_mtimes(tmp_path).items()
    assert len({path.rpartition("/")[0] for path in store.read("t").inputFiles()}) == 1
    assert_same_rows(
        store.read("t"), [("same", 3), *((str(value), value) for value in range(4))]
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_scratch_folder(spark, "x")
    second_dir = new_scratch_folder(spark, "x")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.sparkContext.getCheckpointDir())


def test_cleanup_deletes_only_data_staged_within_scope(spark, pairs):
    def check_files_exist(*dfs) -> list[bool]:
        return [Location(spark, df.inputFiles()[0]).exists() for df in dfs]

    def run_steps():
        intermediate_dfs.append(stage(existing_df))
        return intermediate_dfs[0]

    existing_df = stage(pairs(("a", 1)))
    intermediate_dfs = []
    with releasing_stages():
        result_df = stage_result(run_steps)
        assert check_files_exist(existing_df, *intermediate_dfs, result_df) == [
            True,
            False,
            True,
        ]
        assert result_df.collect() == [("a", 1)]
    assert check_files_exist(existing_df, result_df) == [True, False]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)
