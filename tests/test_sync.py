"""End-to-end sync tests on disk, covering publishing, rejections, audit logging and recovery."""

from dataclasses import replace
from pathlib import Path

import pytest

from nightload.operators.refresh import NOT_LISTED, OUTSIDE_RANGE
from nightload.operators.runs import ALREADY_APPLIED, MISMATCH, NO_LOCAL_DATE
from nightload.plans.audit import AUDIT_LOG
from nightload.plans.holds import NOT_LANDED
from nightload.plans.look_back import sync_look_back
from nightload.plans.sync import SyncJob, post_load, pre_load, run_sync
from nightload.reports.sales import business_date_report
from nightload.sources.store import TableStore
from nightload.specs import ARTICLE_KEYS, ARTICLES, POS_ITEMS
from tests.support import (
    assert_rows,
    list_data_files,
    make_df,
    items,
    land,
    seed_services,
    spoiled,
    table,
)

REPORTS = {"business_dates": business_date_report}
# With four buckets, services a and c hash to different buckets.
FOUR_BUCKETS = replace(POS_ITEMS.layout, service_buckets=4)


def calls(spark, *run_keys):
    return make_df(spark, "service_id STRING, sync_id BIGINT", *run_keys)


def read_pos_items(warehouse):
    return warehouse.read("pos_items").select("service_id", "sync_id", "sale_date")


def read_sync_state(warehouse):
    return warehouse.read("services").select("service_id", "last_sync_id")


def read_audit_log(warehouse):
    return warehouse.read(AUDIT_LOG).select("phase", "service_id", "sync_id", "message")


class TestOneNight:
    """One nightly sync: service a has sync state, b only a store record, c an unknown time zone."""

    @pytest.fixture(scope="class")
    @staticmethod
    def night(spark, tmp_path_factory):
        root = tmp_path_factory.mktemp("night")
        landing, warehouse = (
            TableStore(spark, str(root / name)) for name in ("in", "out")
        )
        seed_services(
            warehouse,
            {"service_id": "a", "last_sync_id": 1, "company": "ACME"},
            {"service_id": "c", "timezone": "Nowhere"},
            stores=["b"],
        )
        existing_rows = [
            ("a", None, day) for day in ("2020-12-01", "2021-01-01", "2021-01-02", None)
        ]
        existing_rows += [("c", None, "2021-01-02")]
        warehouse.create("pos_items", items(spark, *existing_rows), FOUR_BUCKETS)
        policies = {"POS_ITEMS": "5", "daily_totals": "-1"}
        batch_rows = [
            ("a", 2, day) for day in ("2021-01-02", "2021-01-02", "2020-12-01", None)
        ]
        other_run_keys = [("a", 1), ("a", 3), ("a", 9), ("b", 2), ("b", 4), ("c", 5)]
        batch_rows += [(*run_key, "2021-01-03") for run_key in other_run_keys]
        land(
            landing,
            [
                (1, "a", policies),
                (2, "a", policies),
                (3, "a", {}),
                (4, "b", {"pos_items": ""}),
            ]
            + [(5, "c", policies)],
            pos_items=items(spark, *batch_rows),
        )
        files_before = list_data_files(warehouse.location("pos_items"))
        run_sync(landing, warehouse, [POS_ITEMS, ARTICLES], REPORTS)
        return landing, warehouse, files_before

    def test_window_overwrite_keeps_duplicates_and_clears_dates_missing_from_batch(
        self, night
    ):
        assert_rows(
            read_pos_items(night[1]),
            ("a", None, "2020-12-01"),
            ("a", None, None),
            ("a", 2, "2021-01-02"),
            ("a", 2, "2021-01-02"),
            ("b", 4, "2021-01-03"),
            ("c", None, "2021-01-02"),
        )

    def test_unaffected_partitions_are_not_rewritten(self, night):
        _, warehouse, files_before = night
        unchanged_files = files_before & list_data_files(
            warehouse.location("pos_items")
        )
        # The 2021-01-02 entry is the bucket of service c, whose run was rejected.
        assert {file.split("/")[0] for file in unchanged_files} == {
            "sale_date=2020-12-01",
            "sale_date=2021-01-02",
            "sale_date=__HIVE_DEFAULT_PARTITION__",
        }

    def test_rejected_rows_are_quarantined_with_reason(self, night):
        assert_rows(
            night[1]
            .read("pos_items_quarantine")
            .select("service_id", "sync_id", "reason"),
            ("a", 1, ALREADY_APPLIED),
            ("a", 2, OUTSIDE_RANGE),
            ("a", 2, OUTSIDE_RANGE),
            ("a", 3, NOT_LISTED),
            ("a", 9, MISMATCH),
            ("b", 2, MISMATCH),
            ("c", 5, NO_LOCAL_DATE),
        )

    def test_audit_log_records_accepted_and_rejected_runs(self, night):
        accepted_run_keys = [("a", 2), ("a", 3), ("b", 4)]
        assert_rows(
            read_audit_log(night[1]),
            *(
                (phase, *run_key, "ok")
                for phase in ("pre", "post")
                for run_key in accepted_run_keys
            ),
            ("pre", "a", 1, ALREADY_APPLIED),
            ("pre", "a", 9, MISMATCH),
            ("pre", "b", 2, MISMATCH),
            ("pre", "c", 5, NO_LOCAL_DATE),
        )

    def test_reports_use_updated_sync_state(self, night):
        services_df = (
            night[1].read("services").select("service_id", "last_sync_id", "company")
        )
        assert_rows(services_df, ("a", 3, "ACME"), ("c", None, None))
        assert_rows(night[1].read("business_dates"), ("a", "2021-01-04", "2021-01-05"))

    def test_rerun_is_idempotent(self, night):
        landing, warehouse, _ = night
        files_before = {
            name: list_data_files(warehouse.location(name))
            for name in warehouse.tables()
        }
        run_sync(landing, warehouse, [POS_ITEMS, ARTICLES], REPORTS)
        assert files_before == {
            name: list_data_files(warehouse.location(name))
            for name in warehouse.tables()
        }


def test_sync_resumes_after_partial_publish_and_report_failure(spark, landing, store):
    def make_article(sync_id, article_id, modified_at):
        ids = {"service_id": "a", "sync_id": sync_id, "article_id": article_id}
        return ids | {"modified_at": f"{modified_at}T12:00:00"}

    def failing_report(warehouse, synced):
        raise ZeroDivisionError

    # Article 1 was deleted at the source, so cascading the delete requires the old parent table.
    seed_services(store, {"service_id": "a"})
    existing_rows = [
        make_article(None, 1, "2021-01-03"),
        make_article(None, 2, "2020-01-01"),
    ]
    store.create("articles", table(spark, "articles", *existing_rows), ARTICLES.layout)
    store.create(
        "article_keys",
        table(spark, "article_keys", *existing_rows),
        ARTICLE_KEYS.layout,
    )
    batch_df = table(spark, "articles", make_article(1, 2, "2021-01-04"))
    run = (1, "a", {"articles": "5", "article_keys": "5"})
    land(landing, [run], articles=batch_df, article_keys=table(spark, "article_keys"))
    specs = [ARTICLES, ARTICLE_KEYS]

    interrupted_job = SyncJob(landing, store, specs)
    assert interrupted_job.stage()
    interrupted_job.publish(["articles"])
    assert_rows(read_sync_state(store), ("a", None))
    assert store.read("article_keys").count() == 2
    with pytest.raises(RuntimeError, match="unfinished"):
        pre_load(landing, store, specs, calls(spark, ("a", 1)))
    with pytest.raises(ZeroDivisionError):
        run_sync(landing, store, specs, {"broken": failing_report})
    assert not store.exists(AUDIT_LOG)

    run_sync(landing, TableStore(spark, store.root.path), specs, REPORTS)
    assert_rows(store.read("articles").select("sync_id", "article_id"), (1, 2))
    assert_rows(store.read("article_keys").select("article_id"), (2,))
    assert_rows(read_sync_state(store), ("a", 1))
    assert store.read("business_dates").count() == 1
    assert_rows(read_audit_log(store), ("pre", "a", 1, "ok"), ("post", "a", 1, "ok"))


def test_window_sync_prunes_older_partitions(spark, landing, store):
    seed_services(store, {"service_id": "a"})
    existing_df = items(spark, ("a", None, "2020-12-01"), ("a", None, "2021-01-03"))
    store.create("pos_items", existing_df, POS_ITEMS.layout)
    # Corrupt this file so that the job fails if it is read.
    (old_file,) = Path(store.location("pos_items").path).glob(
        "sale_date=2020-12-01/*/part-*"
    )
    old_file.write_text("not Parquet")

    land(
        landing,
        [(1, "a", {"pos_items": "5"})],
        pos_items=items(spark, ("a", 1, "2021-01-04")),
    )
    run_sync(landing, store, [POS_ITEMS])
    assert_rows(
        read_pos_items(store).filter("sale_date > '2020-12-01'"), ("a", 1, "2021-01-04")
    )


def test_full_refresh_of_one_service_does_not_read_or_rewrite_other_buckets(
    spark, landing, store
):
    seed_services(store, {"service_id": "a"}, {"service_id": "c"})
    store.create("pos_items", items(spark, ("c", None, "2021-01-03")), FOUR_BUCKETS)
    (other_bucket_file,) = Path(store.location("pos_items").path).rglob("part-*")
    store.append(
        "pos_items", items(spark, ("a", None, "2021-01-03"), ("a", None, "2020-01-01"))
    )
    land(
        landing,
        [(1, "a", {"pos_items": "-1"})],
        pos_items=items(spark, ("a", 1, "2021-01-03")),
    )
    with spoiled(other_bucket_file):
        run_sync(landing, store, [POS_ITEMS])
    assert_rows(
        read_pos_items(store), ("a", 1, "2021-01-03"), ("c", None, "2021-01-03")
    )


def test_listed_table_missing_from_landing_is_not_treated_as_empty(
    spark, landing, store
):
    seed_services(store, {"service_id": "a"})
    store.create("pos_items", items(spark, ("a", None, "2021-01-03")), POS_ITEMS.layout)
    land(landing, [(1, "a", {"pos_items": "-1"})])
    run_sync(landing, store, [POS_ITEMS])
    assert_rows(read_pos_items(store), ("a", None, "2021-01-03"))
    assert_rows(read_audit_log(store), ("pre", "a", 1, NOT_LANDED + "pos_items"))
    assert_rows(read_sync_state(store), ("a", None))


def test_batch_is_loaded_after_its_run_is_registered(spark, landing, store):
    seed_services(store, {"service_id": "a"})
    land(landing, [], pos_items=items(spark, ("a", 1, "2021-01-03")))
    run_sync(landing, store, [POS_ITEMS])
    assert_rows(read_pos_items(store))

    evolved_df = items(spark, ("a", 1, "2021-01-03")).selectExpr(
        "*", "'north' AS terrace"
    )
    land(landing, [(1, "a", {"pos_items": "5"})], pos_items=evolved_df)
    run_sync(landing, store, [POS_ITEMS])
    assert_rows(store.read("pos_items").select("sync_id", "terrace"), (1, "north"))
    assert_rows(store.read("pos_items_quarantine"))
    assert_rows(
        store.read(AUDIT_LOG).select("phase", "id", "message"),
        *[("pre", 1, MISMATCH), ("pre", 2, "ok"), ("post", 1, "ok")],
    )


def test_pre_load_and_post_load_support_custom_loader(spark, landing, store):
    seed_services(store, {"service_id": "a"}, {"service_id": "b"})
    existing_df = items(spark, ("a", None, "2021-01-03"), ("b", None, "2021-01-03"))
    store.create("pos_items", existing_df, POS_ITEMS.layout)
    land(landing, [(1, "a", {"pos_items": "-1"})])
    run_keys_df = calls(spark, ("a", 1), ("b", 1))

    pre_load(landing, store, [POS_ITEMS], run_keys_df)
    assert_rows(read_pos_items(store), ("b", None, "2021-01-03"))
    assert_rows(read_sync_state(store), ("a", None), ("b", None))

    store.append("pos_items", items(spark, ("a", 1, "2021-01-04")))
    pre_load(landing, store, [POS_ITEMS], run_keys_df)
    post_load(landing, store, run_keys_df)
    assert_rows(
        read_pos_items(store), ("a", 1, "2021-01-04"), ("b", None, "2021-01-03")
    )
    assert_rows(read_sync_state(store), ("a", 1), ("b", None))
    outcomes = [("a", 1, "ok"), ("b", 1, MISMATCH)]
    assert_rows(
        read_audit_log(store),
        *((phase, *o) for phase in ("pre", "post") for o in outcomes),
    )


def test_look_back_sync_overwrites_window_by_service_run_date(spark, landing, store):
    existing_rows = [
        (service, None, day)
        for service in "abc"
        for day in ("2020-12-29", "2020-12-30")
    ]
    store.create("pos_items", items(spark, *existing_rows), POS_ITEMS.layout)
    source_df = items(spark, *((service, 1, "2021-01-04") for service in "abc"))
    run_dates = [("a", "2021-01-04"), ("b", "2021-01-03"), ("c", None)]
    runs_df = make_df(spark, "service_id STRING, run_date DATE", *run_dates)

    sync_look_back(source_df, POS_ITEMS, runs_df, landing, store)
    assert_rows(
        read_pos_items(store),
        existing_rows[0],
        ("a", 1, "2021-01-04"),
        *existing_rows[4:],
    )
