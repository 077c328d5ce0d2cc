"""Tests for table writes: overwrite scope, preservation of unaffected data and failure recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from nightload.plans import tables
from nightload.plans.consolidate import consolidate, read_target
from nightload.sources.layouts import Layout
from nightload.sources.scratch import Scratch, get_checkpoint_dir
from tests.support import assert_rows, list_data_files, make_df, table

SCHEMA = "day DATE, name STRING, n INT"
LAYOUTS = {
    "whole": Layout(),
    "value": Layout(("day", "n")),
    "day": Layout(("day",), per="day"),
    "month": Layout(("day",), per="month"),
    "text": Layout(("name",), per="text"),
    "hash": Layout.hashed("name"),
}


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_layout_round_trips_rows_and_keeps_schema_after_empty_overwrite(
    spark, store, layout
):
    edge_case_rows = [
        ("2021-01-01", "../é/=%" * 60, -1),
        (None, "", None),
        ("2021-02-01", None, 2),
    ]
    df = make_df(spark, SCHEMA, *edge_case_rows)
    store.replace("t", df, layout)
    assert_rows(store.read("t"), *edge_case_rows)

    store.replace("t", store.read("t").filter("n > 5"))
    assert store.read("t").dtypes == df.dtypes
    assert_rows(store.read("t"))


@pytest.mark.parametrize(
    "layout", [LAYOUTS["whole"], LAYOUTS["hash"]], ids=["whole", "hash"]
)
def test_failed_write_leaves_existing_rows_readable(spark, store, layout):
    store.replace("t", make_df(spark, SCHEMA, ("2021-01-01", "old", 1)), layout)
    failing_df = spark.range(4).selectExpr(
        "date(NULL) AS day", "'new' name", "int(1 / (id - 3)) AS n"
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        store.replace("t", failing_df)
    assert_rows(store.read("t"), ("2021-01-01", "old", 1))


def leave_uncommitted_rows(spark, table_path: str) -> None:
    """Simulate an append whose application crashed between the last task and the job commit."""
    task_path = (
        f"{table_path}/_temporary/0/task_202101040000000000_0001_m_000000/table_part=0"
    )
    make_df(spark, "n INT", (99,)).write.parquet(task_path)


def test_uncommitted_append_rows_are_never_visible(spark, store):
    for name, layout in (("whole", Layout()), ("hashed", Layout.hashed("n"))):
        store.replace(name, make_df(spark, "n INT", (1,)), layout)
        leave_uncommitted_rows(spark, store.location(name).path)

    store.append("whole", make_df(spark, "n INT", (2,)))
    assert_rows(store.read("whole"), (1,), (2,))
    with pytest.raises(FileExistsError, match="_temporary"):
        store.append("hashed", make_df(spark, "n INT", (2,)))


def test_merge_includes_rows_from_all_appends(spark, store):
    for row in [(1, "a"), (2, "b"), (3, "c")]:
        store.append("t", make_df(spark, "id INT, value STRING", row))
    tables.publish_max_per_key(
        store, "t", make_df(spark, "id INT, value STRING", (2, "z")), ["id"], []
    )
    assert_rows(store.read("t"), (1, "a"), (2, "z"), (3, "c"))


def test_merge_interrupted_between_partitions_is_completed_by_next_merge(
    spark, store, monkeypatch
):
    def raise_storage_error(*_, **__):
        raise OSError("the storage went away")

    def merge(ids, *rows):
        groups_df = make_df(spark, "id INT", *zip(ids))
        tables.publish_groups(
            store,
            "t",
            groups_df,
            make_df(spark, "id INT, n INT", *rows),
            Layout(["id"]),
        )

    merge([1, 2], (1, 0), (2, 0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "_write_folder", raise_storage_error)
        merge([1, 2], (1, 1))
    merge([3], (3, 3))
    assert_rows(store.read("t"), (1, 1), (3, 3))


def test_table_is_readable_after_interrupted_definition_write(spark, store):
    store.replace("t", spark.range(1))
    (store.location("t") / "_table" / "definition.json").write_text('{"schema": ')
    assert_rows(store.read("t"), (0,))


def test_rerunning_numbered_load_overwrites_only_that_load(spark, store):
    for load_no, value in [(1, 10), (2, 20), (2, 21)]:
        store.put("t", load_no, make_df(spark, "n INT", (value,)))
    assert_rows(store.read("t"), (10,), (21,))
    assert_rows(store.read_loads("t", [2, 9]), (21,))


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "_staging", "a*"])
def test_unsafe_table_names_are_rejected(store, name):
    with pytest.raises(ValueError):
        store.location(name)


def test_externally_written_files_are_readable_but_never_overwritten(spark, store):
    spark.range(1).write.parquet(store.location("t").path)
    with pytest.raises(FileExistsError):
        store.replace("t", spark.range(5))
    assert_rows(store.read("t"), (0,))


def test_partitioning_by_raw_string_column_is_rejected(spark, store):
    with pytest.raises(ValueError, match="no date or integer"):
        store.replace("t", make_df(spark, SCHEMA), Layout(("name",)))


def test_schema_evolution_adds_columns_without_rewriting_files(spark, landing, store):
    store.replace("t", make_df(spark, "id INT, line STRING", (1, "old")))
    files_before = list_data_files(store.location("t"))
    landing.replace("t", make_df(spark, "PRICE DOUBLE, ID INT", (2.5, 2)))

    assert tables.append_with_schema_evolution(landing, store, "t") == ["price"]
    assert store.read("t").columns == ["id", "line", "price"]
    assert_rows(store.read("t"), (1, "old", None), (2, None, 2.5))
    assert files_before < list_data_files(store.location("t"))
    with pytest.raises(ValueError, match="stored as int but arrives as string"):
        store.append("t", make_df(spark, "id STRING", ("x",)))


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, store):
    schema = "id INT, version INT, value STRING"
    stored_rows = [(1, 9, "a"), (1, 9, "b"), (2, 0, "c"), (2, 0, "c"), (None, 0, "d")]
    store.replace("t", make_df(spark, schema, *stored_rows), Layout.hashed("id"))
    updates_df = make_df(
        spark, schema, (1, 2, None), (1, 1, "z"), (3, 1, "n"), (None, 1, "x")
    )
    for _ in range(2):
        tables.publish_upsert(store, "t", updates_df, ["id"], ["version"])
    assert_rows(store.read("t"), (1, 2, None), *stored_rows[2:], (3, 1, "n"))
    assert_rows(store.read("t_quarantine"), (None, 1, "x", "null key"))


def test_publish_groups_clears_groups_without_rows_and_preserves_other_groups(
    spark, store
):
    schema = "id INT, value STRING"
    store.replace(
        "t", make_df(spark, schema, (1, "a"), (2, "b"), (3, "c")), Layout(("id",))
    )
    files_before = list_data_files(store.location("t"))
    groups_df = make_df(spark, "id INT", (1,), (2,))
    tables.publish_groups(store, "t", groups_df, make_df(spark, schema, (1, "new")))
    assert_rows(store.read("t"), (1, "new"), (3, "c"))
    assert [
        file[:4] for file in files_before & list_data_files(store.location("t"))
    ] == ["id=3"]


def test_upsert_removes_moved_key_from_old_partition(spark, store):
    store.replace(
        "t", make_df(spark, "id INT, shelf INT", (1, 1), (2, 2)), Layout(("shelf",))
    )
    files_before = list_data_files(store.location("t"))
    tables.publish_upsert(
        store, "t", make_df(spark, "id INT, shelf INT", (1, 3)), ["id"], []
    )
    assert_rows(store.read("t"), (1, 3), (2, 2))
    assert [
        file[:7] for file in files_before & list_data_files(store.location("t"))
    ] == ["shelf=2"]


def test_reconsolidating_service_moves_only_its_rows(spark, store):
    def run_consolidation(targets: dict, *rows):
        settings = (
            {"service_id": service_id, "merge_target": target}
            for service_id, target in targets.items()
        )
        sales_df = make_df(spark, "service_id STRING, n INT", *rows)
        consolidate(
            sales_df,
            table(spark, "services", *settings),
            table(spark, "stores"),
            store,
            "t",
        )

    run_consolidation(
        {"a": " north ", "b": "north", "c": " "}, ("a", 1), ("b", 2), ("b", 2), ("c", 3)
    )
    run_consolidation({"a": "sur/é"}, ("a", 4))
    assert_rows(
        read_target(store, "t", "north").select("service_id", "n"), ("b", 2), ("b", 2)
    )
    assert_rows(read_target(store, "t", "sur/é").select("service_id", "n"), ("a", 4))


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    other_df = Scratch(spark).save(spark.range(1))
    with Scratch(spark) as scratch:
        scratch.save(spark.range(1))
        scratch_dir = Path(scratch.path("x").removeprefix("file:")).parent
        assert scratch_dir.parent == Path(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not scratch_dir.exists()
    assert_rows(other_df, (0,))


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def break_table_listing(store, table_name: str) -> None:
    """Add a synthetic conflicting partition directory so that any full table listing fails."""
    (store.location(table_name) / "stray=1/rows.parquet").write_text("no rows")
    with pytest.raises(PySparkException, match="CONFLICTING_PARTITION"):
        store.read(table_name)


@pytest.mark.parametrize("kind", ["value", "month", "text"])
def test_read_lists_only_requested_partitions(spark, store, kind):
    expected_rows = [("2021-01-01", "a", -1), (None, None, None)]
    df = make_df(spark, SCHEMA, *expected_rows, ("2021-02-01", "b", 2))
    store.replace("t", df, LAYOUTS[kind])
    break_table_listing(store, "t")
    partitions = store.partitions_of(
        "t", make_df(spark, SCHEMA, *expected_rows, ("1999-01-01", "absent", 9))
    )
    assert_rows(store.read("t", partitions), *expected_rows)
    assert_rows(store.read("t", []))
    assert store.read("t", partitions).dtypes == store.read("t", []).dtypes == df.dtypes


def test_upsert_lists_only_affected_range_partitions(spark, store):
    store.replace(
        "t", spark.range(400).selectExpr("id", "'old' AS value"), Layout.ranged("id")
    )
    break_table_listing(store, "t")
    updates_df = make_df(spark, "id BIGINT, value STRING", (7, "new"))
    tables.publish_upsert(store, "t", updates_df, ["id"], [])
    partition_df = store.read("t", store.partitions_of("t", updates_df))
    assert_rows(partition_df.filter("id IN (7, 8)"), (7, "new"), (8, "old"))
