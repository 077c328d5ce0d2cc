"""Check that physical query plans scale to large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest

from nightload.operators.codes import resolve_article_codes
from nightload.operators.links import group_articles_by_barcode
from nightload.queries import (
    calendars,
    extraction,
    monitoring,
    quality,
    refresh,
    reports,
    runs,
)
from nightload.sources.layouts import Layout
from nightload.sources.scratch import Scratch
from tests.support import make_df

LAZY_QUERIES = [
    calendars.relative_dates,
    calendars.service_sync_date,
    extraction.joined_extract,
    monitoring.missing_sales_days,
    monitoring.resend_changes,
    monitoring.sync_backlog,
    monitoring.window_coverage_gaps,
    quality.collated_key_lookup,
    quality.unmapped_codes,
    refresh.child_purge,
    refresh.late_rows,
    reports.business_day_comparison,
    reports.monthly_group_rollup,
    reports.morning_report,
    runs.match_service_files,
    runs.refresh_policy,
]


def get_query_plan(rows) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_broadcast_cartesian_product_or_python_udf(
    spark, data_dir, set_conf, query
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_query_plan(query(spark, data_dir))
    assert not re.findall("Broadcast|CartesianProduct|EvalPython|InPandas", plan)


def test_entry_filter_and_fields_are_pushed_down_to_scan(spark, data_dir):
    plan = get_query_plan(extraction.filtered_extract(spark, data_dir))
    assert (
        "GreaterThanOrEqual(net_amount,500.00)"
        in re.search("PushedFilters: .*", plan)[0]
    )
    columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert columns == [
        "ticket_id",
        "service_id",
        "doc_type",
        "sale_date",
        "doc_status",
        "net_amount",
    ]


def test_timestamp_lookback_is_pushed_down_to_joined_table(spark, data_dir):
    plan = get_query_plan(extraction.joined_extract(spark, data_dir))
    assert "GreaterThanOrEqual(created_at,2020-12-30T00:00)" in plan


def test_top_n_is_limited_per_partition_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        extraction.ordered_limit_extract(spark, data_dir)
    )
    assert "row_number(), 10, Partial" in get_query_plan(
        reports.top_articles(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        calendars.business_calendar,
        calendars.ticket_date_attributes,
        extraction.manifest_check,
    ],
    ids=lambda query: query.__name__,
)
def test_row_level_transformations_do_not_shuffle(spark, data_dir, query):
    assert "Exchange" not in get_query_plan(query(spark, data_dir))


def test_manifest_is_parsed_once(spark, data_dir):
    assert (
        get_query_plan(extraction.manifest_check(spark, data_dir)).count("from_json")
        == 1
    )


def test_lookup_by_partition_value_prunes_other_partitions(spark, store):
    store.replace(
        "t", make_df(spark, "month DATE, n INT", ("2021-01-01", 1)), Layout(("month",))
    )
    plan = get_query_plan(store.read("t").where("month = '2021-02-01'"))
    assert "2021-02-01" in re.search("PartitionFilters: .*", plan)[0]


@pytest.fixture
def tiny_tasks(set_conf):
    """Disable auto-broadcast and lower AQE size thresholds so kilobytes behave like gigabytes."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")


def test_hot_article_code_uses_skew_joins(spark, tiny_tasks):
    ids_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 20 > 0, 0, id) AS article_id"
    )
    lines_df = ids_df.selectExpr(
        "*", "'a' AS service_id", "string(article_id) AS article_code"
    )
    resolved_df = resolve_article_codes(
        lines_df, lines_df.withColumnRenamed("article_code", "key_code")
    )
    resolved_df.toArrow()
    assert (
        len(re.findall(r"\d\) SortMergeJoin\(skew=true\)", get_query_plan(resolved_df)))
        == 2
    )


def test_large_article_group_uses_skew_joins(spark, tiny_tasks, monkeypatch):
    skew_join_keys = set()
    original_save = Scratch.save

    def record_skew_joins(rows):
        rows.toArrow()
        skew_join_keys.update(
            re.findall(r"skew=true.*\nLeft keys \[1\]: \[(\w+)#", get_query_plan(rows))
        )
        return rows

    monkeypatch.setattr(
        Scratch,
        "save",
        lambda scratch, rows: original_save(scratch, record_skew_joins(rows)),
    )
    keys_df = spark.range(40_000, numPartitions=8).selectExpr(
        "'a' AS service_id",
        "id AS article_id",
        "'barcode' AS key_role",
        "explode(array('middle', if(id % 2 = 0, 'before', 'past') || id)) AS key_code",
    )
    groups_df = record_skew_joins(group_articles_by_barcode(keys_df))
    assert (
        groups_df.where("group_article_id = 0 AND group_size = 40000").count() == 40_000
    )
    assert skew_join_keys >= {"low", "high", "root"}
