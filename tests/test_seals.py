"""Tests for CSV run seals (line counts and checksums), using synthetic files and corruption."""

import gzip
from pathlib import Path

from nightload.plans import holds, seals
from nightload.plans.seals import hold_broken_seals, read_seals, seal_runs
from nightload.plans.sync import post_load, pre_load
from nightload.sources.landed_files import measure_lines
from nightload.sources.locations import Location
from nightload.sources.scratch import Scratch
from nightload.sources.store import TableStore
from tests.support import assert_rows, make_df, land

CALLS_SCHEMA = "service_id STRING, sync_id BIGINT"
HEADER = "day,note\n"
FIRST = "2021-01-03,one\n"
SECOND = "2021-01-04,two\n"
COMPLETE_CSV = HEADER + FIRST + SECOND


def write_run_files(
    store: TableStore,
    service_id: str,
    sync_id: int,
    *contents: str,
    table: str = "sales",
) -> None:
    run_dir = Path(
        store.root.path,
        "files",
        table,
        f"service_id={service_id}",
        f"sync_id={sync_id}",
    )
    run_dir.mkdir(parents=True, exist_ok=True)
    for index, content in enumerate(contents):
        (run_dir / f"{index}.csv").write_text(content)


def test_line_count_and_checksum_are_independent_of_input_splits(
    spark, tmp_path, set_conf
):
    def get_file_stats():
        return (
            measure_lines(spark, [str(tmp_path / "a.csv")])
            .select("lines", "checksum")
            .first()
        )

    (tmp_path / "a.csv").write_text(HEADER + (FIRST + SECOND) * 50)
    single_split_stats = get_file_stats()
    set_conf("spark.sql.files.maxPartitionBytes", "400")
    assert single_split_stats == get_file_stats() and single_split_stats.lines == 100
    assert_rows(measure_lines(spark, []))


def test_each_corruption_type_holds_only_affected_service(spark, landing, tmp_path):
    cases = [
        ("regrouped", 1, [HEADER + SECOND, HEADER + FIRST], "ok"),
        ("lost", 2, [], holds.BATCH_MISSING + "sales"),
        ("lost", 3, [COMPLETE_CSV], holds.EARLIER_RUN_HELD),
        ("emptied", 4, [""], holds.BATCH_MISSING + "sales"),
        ("cut", 5, [HEADER + FIRST], holds.LINE_COUNT_MISMATCH + "sales"),
        (
            "doubled",
            6,
            [COMPLETE_CSV, COMPLETE_CSV],
            holds.LINE_COUNT_MISMATCH + "sales",
        ),
        ("altered", 7, [COMPLETE_CSV[:-3]], holds.CONTENT_MISMATCH + "sales"),
        ("extra", 8, [COMPLETE_CSV], holds.NO_RECEIPT + "notes"),
    ]
    empty_or_unsealed_runs = [
        ("quiet", 9, "ok"),
        ("quiet", 10, holds.NOT_SEALED),
        ("unsealing", 11, "ok"),
    ]
    expected = [
        (service_id, sync_id, outcome) for service_id, sync_id, _, outcome in cases
    ] + empty_or_unsealed_runs
    validated_runs_df = make_df(
        spark,
        f"{CALLS_SCHEMA}, outcome STRING",
        *((*row[:2], "ok") for row in expected),
    )
    sender_store = TableStore(spark, str(tmp_path / "sender"))
    seal_runs(sender_store, validated_runs_df.filter("sync_id = 1"), landing)
    for service_id, sync_id, contents, _ in cases:
        write_run_files(sender_store, service_id, sync_id, COMPLETE_CSV)
        write_run_files(landing, service_id, sync_id, *contents)
    write_run_files(landing, "extra", 8, COMPLETE_CSV, table="notes")
    write_run_files(landing, "unsealing", 11, COMPLETE_CSV)
    seal_runs(sender_store, validated_runs_df.filter("sync_id <= 9"), landing)
    assert_rows(
        hold_broken_seals(validated_runs_df, landing, Scratch(spark)), *expected
    )


def test_small_mounted_files_get_the_same_seal_without_collecting_paths(
    spark, landing, monkeypatch
):
    escaped_service_id = "a+b %2F ñ"
    collected_files = []
    contents = [
        COMPLETE_CSV,
        COMPLETE_CSV[:-1],
        COMPLETE_CSV.replace("\n", "\r\n"),
        HEADER,
        "",
        "\n\n",
        "\ufeff" + COMPLETE_CSV,
    ]
    for sync_id, content in enumerate(contents):
        write_run_files(landing, escaped_service_id, sync_id, content)
    run_dir = Path(
        landing.root.path,
        "files",
        "sales",
        f"service_id={escaped_service_id}",
        "sync_id=0",
    )
    (run_dir / "latin.csv").write_bytes(COMPLETE_CSV.encode() + b"\xff\xf1\n")
    (run_dir / "packed.csv.gz").write_bytes(gzip.compress(COMPLETE_CSV.encode()))
    (run_dir / "large.csv").write_text(HEADER + FIRST * 80_000)
    for hidden_file in ("_marker", ".unfinished.csv", "1.csv._COPYING_"):
        (run_dir / hidden_file).write_text(COMPLETE_CSV)

    def seal_and_collect() -> list:
        seal_runs(
            landing,
            make_df(
                spark,
                CALLS_SCHEMA,
                *(("a+b / ñ", sync_id) for sync_id in range(len(contents))),
            ),
        )
        return read_seals(landing).orderBy("sync_id").collect()

    def measure_lines_spy(session, paths):
        collected_files.extend(Path(path).name for path in paths)
        return measure_lines(session, paths)

    monkeypatch.setattr(seals, "measure_lines", measure_lines_spy)
    mounted_seals = seal_and_collect()
    assert sorted(collected_files) == ["large.csv", "packed.csv.gz"]
    assert mounted_seals[0].tables[0].lines == 80_007
    monkeypatch.setattr(Location, "local_path", lambda _: None)
    assert mounted_seals == seal_and_collect()
