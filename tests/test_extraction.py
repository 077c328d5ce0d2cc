"""Tests for manifest parsing, single-entry extraction and full manifest runs."""

import json
from datetime import date, datetime
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException

from nightload.operators import extraction, manifests
from nightload.plans.extract import backfill, run_manifest, snapshot_table
from nightload.plans.submit import submit_run
from nightload.sources.databases import DataFrameSource, JdbcSource, open_source
from nightload.sources.landing import IncompleteExtractError, require_complete
from nightload.sources.manifest import (
    ManifestEntry,
    ManifestError,
    parse_keys,
    parse_manifest,
)
from tests.support import assert_rows, list_data_files, make_df, manifest, table

TODAY = date(2021, 1, 10)
HEADS = "id INT, day DATE, note STRING"


@pytest.fixture
def source(spark):
    headers = [
        (1, "2021-01-04", "DATE()"),
        (2, "2021-01-05", None),
        (2, "2021-01-10", "again"),
    ]
    headers += [(3, None, ""), (4, "2021-01-11", "future")]
    lines = [(10, 1, 5), (20, 2, None), (21, 2, 7), (30, None, 7)]
    return DataFrameSource(
        {
            "heads": make_df(spark, HEADS, *headers),
            "lines": make_df(spark, "line INT, id INT, amount INT", *lines),
        }
    )


def extract(source, position=None, **keys):
    (entry,) = parse_manifest(manifest(keys))
    return extraction.extract(entry, source, TODAY, position)


# The malformed manifests are synthetic test data.
@pytest.mark.parametrize(
    "text",
    [
        "[",
        "{}",
        "[1]",
        '[{"table": "t"}]',
        manifest({"table": "t", "extra": ""}),
        manifest({"table": "t", "limit": 5}),
        manifest({"table": "t", "limit": "-5"}),
        manifest({"table": "t", "active": "yes"}),
        manifest({"table": "../t"}),
        manifest({"table": "t"}, {"table": " T"}),
    ],
)
def test_rejects_invalid_manifest(text):
    with pytest.raises(ManifestError):
        parse_manifest(text)


@pytest.mark.parametrize("key", ["ID", [], [1], None])
def test_primary_key_requires_list_of_column_names(key):
    with pytest.raises(ManifestError):
        parse_keys(json.dumps([{"table": "T", "primaryKey": key}]))


@pytest.mark.parametrize(
    "keys",
    [
        {"table": "absent"},
        {"table": "heads", "fields": "id, absent"},
        {"table": "heads", "fields": "id, heads.id"},
        {"table": "heads", "filter": "id >"},
        {"table": "heads", "order": "id sideways"},
        {"table": "heads", "join": "CROSS JOIN lines"},
        {"table": "heads", "join": "JOIN absent USING (id)"},
    ],
)
def test_rejects_entry_incompatible_with_source(source, keys):
    with pytest.raises(ManifestError):
        extract(source, **keys)


def test_lookback_spans_six_dates_and_preserves_string_literals(source):
    recent_df = extract(
        source, table=" HEADS", fields="Heads.ID ", filter="day >= date( ) - 5"
    )
    assert_rows(recent_df, (2,), (2,), (4,))
    assert_rows(
        extract(source, table="heads", fields="id", filter="note = 'DATE()'"), (1,)
    )


def test_date_filter_requires_explicit_as_of_date(source):
    with pytest.raises(ManifestError, match="as-of date"):
        extraction.extract(ManifestEntry("heads", filter="day = DATE()"), source)


@pytest.mark.parametrize(
    "join", ["JOIN heads h USING (id)", "inner join HEADS AS h on h.id=lines.id"]
)
def test_filter_only_join_does_not_duplicate_rows(source, join):
    lines_df = extract(source, table="lines", join=join, filter="h.day >= DATE() - 5")
    assert_rows(lines_df, (20, 2, None), (21, 2, 7))


def test_left_join_selects_columns_from_both_tables(source):
    join = "LEFT OUTER JOIN heads USING (id)"
    lines_df = extract(
        source, table="lines", fields="line, id, note", join=join, filter="amount > 0"
    )
    assert_rows(
        lines_df, (10, 1, "DATE()"), (21, 2, None), (21, 2, "again"), (30, None, None)
    )


@pytest.mark.parametrize("most_in_one_task", [100, 1])
def test_limit_applies_after_ordering_by_unselected_columns(
    source, monkeypatch, most_in_one_task
):
    monkeypatch.setattr(extraction, "MAX_TOP_ROWS", most_in_one_task)
    top_df = extract(
        source, "place", table="lines", fields="line", order="AMOUNT desc", limit="3"
    )
    assert top_df.collect() == [(21, 1), (30, 2), (10, 3)]
    assert dict(top_df.dtypes)["place"] == "bigint"


def test_overlapping_backfills_do_not_duplicate_rows(source, landing):
    entry = ManifestEntry(
        "heads", fields=("id",), date_field="day", filter="day = DATE()"
    )
    backfill(entry, source, landing, date(2021, 1, 1), date(2021, 1, 5))
    files_before = list_data_files(landing.location("heads"))
    backfill(entry, source, landing, date(2021, 1, 5), date(2021, 1, 10))
    assert_rows(
        landing.read("heads"), (1, "2021-01-04"), (2, "2021-01-05"), (2, "2021-01-10")
    )
    assert len(files_before & list_data_files(landing.location("heads"))) == 1

    source_after_delete = DataFrameSource(
        {"heads": source.read("heads").filter("id <> 2")}
    )
    backfill(entry, source_after_delete, landing, date(2021, 1, 6), date(2021, 1, 10))
    assert_rows(landing.read("heads"), (1, "2021-01-04"), (2, "2021-01-05"))


def test_run_manifest_lands_and_lists_active_tables(source, landing, tmp_path, caplog):
    manifest_path = tmp_path / "manifest.json"
    keys = tmp_path / "keys.json"
    keys.write_text('[{"table": "LINES", "primaryKey": ["ID", "LINE"]}]')
    manifest_path.write_text(
        manifest(
            {
                "table": "HEADS",
                "filter": "id = 1",
                "comment1": "-1",
                "comment2": "note",
            },
            {"table": "ABSENT", "active": "false"},
            {"table": "LINES", "fields": "ID, LINE", "comment1": "5"},
        )
    )
    for _ in range(2):
        assert run_manifest(str(manifest_path), source, landing, keys=str(keys)) == [
            "heads",
            "lines",
        ]

    require_complete(landing)
    assert "heads has a filter but is refreshed in full" in caplog.text
    assert_rows(landing.read("lines"), (1, 10), (2, 20), (2, 21), (None, 30))
    assert_rows(
        landing.read("run_tables"),
        (1, "heads", "-1", "note", None),
        (2, "lines", "5", "", "['id', 'line']"),
    )


def test_incomplete_extract_cannot_be_submitted(source, landing, store, tmp_path):
    manifest_path = tmp_path / "manifest.json"
    manifest_path.write_text(
        manifest({"table": "heads"}, {"table": "lines", "filter": "1 / (id - 2) > 0"})
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        run_manifest(str(manifest_path), source, landing)
    with pytest.raises(IncompleteExtractError):
        submit_run(landing, store, "a", 1, datetime(2021, 1, 10))


@pytest.mark.parametrize("kind", ["orc", "json", "csv"])
def test_snapshot_uses_source_schema(spark, landing, tmp_path, kind):
    rows = [(1, 'señal, "x"\ny'), (1, 'señal, "x"\ny'), (2, None)]
    writer = make_df(spark, "id BIGINT, note STRING", *rows).write
    writer.save(
        str(tmp_path / "source" / f"NOTES.{kind}"), kind, header=True, escape='"'
    )
    typed_source = open_source(
        spark, kind, tmp_path / "source", schemas={"NOTES": "id LONG, note STRING"}
    )
    assert snapshot_table(typed_source, "notes", landing) == 3
    assert_rows(landing.read("notes"), *rows)
    assert (
        snapshot_table(open_source(spark, kind, tmp_path / "source"), "notes", landing)
        == 3
    )
    assert_rows(
        landing.read("notes"),
        *((i if kind == "orc" else str(i), note) for i, note in rows),
    )


def test_csv_snapshot_distinguishes_empty_string_from_null(spark, landing, tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "notes.csv").write_text(
        'id,note\n1,""\n2,\n3, é \n', encoding="utf-8"
    )
    snapshot_table(
        open_source(spark, "csv", str(tmp_path / "export")), "notes", landing
    )
    assert_rows(landing.read("notes"), ("1", ""), ("2", None), ("3", " é "))


def test_large_jdbc_table_is_read_in_range_partitions(spark):
    lines_df = spark.range(400).selectExpr("id * id * id AS id")
    mock_spark = MagicMock()
    mock_spark.read.load.side_effect = lambda query, **_: spark.sql(
        query.replace("FROM lines", "FROM {lines}"), lines=lines_df
    )
    source = JdbcSource(
        mock_spark, "jdbc:example:shop", split_by={"lines": "id"}, connections=4
    )

    source.read("lines")
    predicates = mock_spark.read.jdbc.call_args.kwargs["predicates"]
    assert [
        lines_df.filter(predicate).count() for predicate in predicates
    ] == pytest.approx([100] * 4, abs=13)
    source.read("units")
    assert mock_spark.read.jdbc.call_args.kwargs["predicates"] is None
    # This SQL injection attempt is synthetic test data.
    with pytest.raises(ManifestError):
        source.read("units; DROP TABLE units")


def make_services_with_manifests(spark, manifest_texts):
    rows = (
        {"service_id": str(i), "manifest": text}
        for i, text in enumerate(manifest_texts)
    )
    return table(spark, "services", *rows)


def test_manifest_must_be_well_formed_json_array_of_objects(spark):
    # The malformed manifests are synthetic test data.
    malformed = [
        None,
        "",
        "null",
        '{"table": "t"}',
        '[{"table": "t"}',
        '[{"table": "t"}] x',
    ]
    malformed += [
        "[{}, 1]",
        "[{}, null]",
        "[[]]",
        "[{}],[{}]",
        "[{}]]",
        "[{'table': 't'}]",
    ]
    services_df = make_services_with_manifests(spark, [*malformed, " [ ]\n"])
    assert_rows(manifests.parse_manifest_entries(services_df))
    assert_rows(
        manifests.find_manifest_problems(services_df),
        *((str(i), 0, "unreadable", None) for i in range(len(malformed))),
    )


def test_service_manifest_values_are_parsed_as_trimmed_strings(spark):
    entries = [
        {
            "active": True,
            "table": " T ",
            "fields": "A.B.C , d,",
            "limit": 500,
            "comment1": -1,
        },
        {
            "active": " TRUE",
            "table": "t",
            "fields": " * ",
            "limit": "1234567890",
            "filter": " ",
        },
        {"table": None},
    ]
    parsed_df = manifests.parse_manifest_entries(
        make_services_with_manifests(spark, [json.dumps(entries)])
    )
    columns = (
        "entry_no table_name active field_names row_limit comment1 repeated".split()
    )
    assert_rows(
        parsed_df.select(*columns),
        (1, "t", True, "['c', 'd', '']", 500, "-1", False),
        (2, "t", True, None, None, None, True),
        (3, None, False, None, None, None, False),
    )
