"""A single-pass refresh produces the same result as applying each run sequentially."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, time, timedelta

import pytest

from nightload.operators.refresh import TableRefresh
from nightload.sources.literals import create_literal_df
from nightload.sources.scratch import Scratch
from nightload.specs import (
    ARTICLE_KEYS,
    ARTICLES,
    PERIOD_BALANCES,
    POS_ITEMS,
    parse_table_specs,
)
from tests.support import assert_rows, table

POLICIES_SCHEMA = """service_id STRING, sync_id BIGINT, run_date DATE, table_name STRING, mode STRING,
              days INT"""
LISTED_TABLES = ["article_keys", "articles", "pos_items", "ledger", "stock"]
TABLES = [POS_ITEMS, ARTICLES, ARTICLE_KEYS, PERIOD_BALANCES]


class RandomFleet:
    """Random services with frequent date and key collisions, skewed so one has about a third of the runs."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.rows = {spec.name: [] for spec in TABLES}
        self.policies = []
        service_ids = [f"s{index}" for index in range(40)]
        for service_id in service_ids:
            self._add_rows(service_id, None, 8)
        for sync_id in range(-20, 220):
            service_id = (
                "s0"
                if self.random.random() < 1 / 3
                else self.random.choice(service_ids)
            )
            self._add_run(service_id, sync_id)
            self._add_rows(service_id, sync_id, 4)

    def _day(self) -> date:
        """Return a random date around the end of 2020, or occasionally of 2017 or 2018."""
        year = self.random.choice([2020] * 8 + [2017, 2018])
        return date(year, 12, 24) + timedelta(self.random.randrange(16))

    def _maybe(self, value):
        return None if self.random.random() < 0.15 else value

    def _add_run(self, service_id: str, sync_id: int) -> None:
        run = {"service_id": service_id, "sync_id": sync_id, "run_date": self._day()}
        for name in self.random.sample(LISTED_TABLES, 4):
            modes = ["full", "window", "year", "month", "none"]
            (mode,) = self.random.choices(modes, [1, 10, 2, 3, 2])
            days = (
                self.random.choice([1, 1, 2, 2, 5, 5, 1096, 99999])
                if mode == "window"
                else None
            )
            self.policies.append(run | {"table_name": name, "mode": mode, "days": days})

    def _add_rows(
        self, service_id: str, sync_id: int | None, row_count_bound: int
    ) -> None:
        choice = self.random.choice
        maybe_null = self._maybe

        def make_timestamp():
            return maybe_null(
                datetime.combine(self._day(), choice([time.min, time(23, 59, 59)]))
            )

        row_factories = {
            "pos_items": lambda: {
                "sale_date": maybe_null(self._day()),
                "item_no": choice([1, 2]),
            },
            "articles": lambda: {
                "article_id": choice(range(8)),
                "article_name": maybe_null(choice("abé")),
                "created_at": make_timestamp(),
                "modified_at": make_timestamp(),
            },
            "article_keys": lambda: {
                "article_id": maybe_null(choice(range(9))),
                "key_id": choice([1, 2]),
            },
            "period_balances": lambda: {
                "table_name": choice(["ledger", "stock"]),
                "period_year": maybe_null(choice([2018, 2019, 2020, 2021, 2024])),
                "period_month": maybe_null(choice([0, 1, 2, 11, 12, 13])),
            },
        }
        for name, make_row in row_factories.items():
            for _ in range(self.random.randrange(row_count_bound)):
                self.rows[name].append(
                    {"service_id": service_id, "sync_id": sync_id} | make_row()
                )


def in_range(policy: dict, row: dict) -> bool | None:
    """Return whether the row is in the policy's refresh range, or None if no range applies."""
    mode = policy["mode"]
    run_date = policy["run_date"]
    if mode == "full":
        return True
    if mode == "window" and "period_year" not in row:
        row_dates = [
            row.get(column) for column in ("sale_date", "created_at", "modified_at")
        ]
        return any(
            0 <= run_date.toordinal() - d.toordinal() <= policy["days"]
            for d in row_dates
            if d
        )
    if mode == "year" and "period_year" in row:
        return (row["period_year"] or 0) >= run_date.year - 1
    if mode == "month" and "period_year" in row:
        return row["period_year"] == run_date.year and row["period_month"] in (
            run_date.month - 1,
            run_date.month,
        )
    return None


def apply_policies_sequentially(fleet: RandomFleet) -> dict[str, list[dict]]:
    tables = {
        name: [r for r in rows if r["sync_id"] is None]
        for name, rows in fleet.rows.items()
    }
    # Within a run, refresh article_keys first because its range depends on the pre-refresh articles.
    sorted_policies = sorted(
        fleet.policies,
        key=lambda p: (p["sync_id"], LISTED_TABLES.index(p["table_name"])),
    )
    for policy in sorted_policies:
        apply_policy(policy, tables, fleet.rows)
    return tables


def apply_policy(policy: dict, tables: dict, landed_rows: dict) -> None:
    service_id = policy["service_id"]
    listed_table = policy["table_name"]
    target_table = listed_table if listed_table in tables else "period_balances"

    def matches_service_and_table(row):
        return (
            row["service_id"] == service_id
            and row.get("table_name", listed_table) == listed_table
        )

    batch = [
        r
        for r in landed_rows[target_table]
        if matches_service_and_table(r) and r["sync_id"] == policy["sync_id"]
    ]
    replaced_ids = {row.get("article_id") for row in batch} - {None}
    if target_table == "articles":
        sort_columns = ("modified_at", "article_name", "created_at")
        batch.sort(key=lambda row: [(row[c] is not None, row[c]) for c in sort_columns])
        batch = list({row["article_id"]: row for row in batch}.values())
    elif target_table == "article_keys":
        parent_rows = (
            row for row in tables["articles"] if row["service_id"] == service_id
        )
        replaced_ids |= {
            row["article_id"] for row in parent_rows if in_range(policy, row)
        }
    else:
        batch = [row for row in batch if in_range(policy, row) is not False]
    tables[target_table] = batch + [
        row
        for row in tables[target_table]
        if not (
            matches_service_and_table(row)
            and (in_range(policy, row) or row.get("article_id") in replaced_ids)
        )
    ]


def make_table_refresh(
    spark, spec, rows: list[dict], policies: list[dict]
) -> TableRefresh:
    all_rows_df = table(spark, spec.name, *rows)
    stored_df = all_rows_df.filter("sync_id IS NULL")
    batch_df = all_rows_df.filter("sync_id IS NOT NULL")
    return TableRefresh(
        spec, stored_df, batch_df, create_literal_df(spark, policies, POLICIES_SCHEMA)
    )


def dicts_to_multiset(rows: list[dict], columns) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


@pytest.mark.parametrize("spec", TABLES, ids=lambda spec: spec.name)
@pytest.mark.parametrize(("seed", "broadcast_limit"), [(1, "10MB"), (2, "-1")])
def test_single_pass_refresh_matches_sequential_refresh(
    spark, set_conf, spec, seed, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    fleet = RandomFleet(seed)
    input_rows = fleet.rows[spec.name]
    expected_rows = apply_policies_sequentially(fleet)[spec.name]
    parent_refresh = spec.parent and make_table_refresh(
        spark, ARTICLES, fleet.rows["articles"], fleet.policies
    )
    result = make_table_refresh(spark, spec, input_rows, fleet.policies).apply(
        Scratch(spark), parent_refresh
    )

    columns = list(input_rows[0])
    before = dicts_to_multiset(
        [row for row in input_rows if row["sync_id"] is None], columns
    )
    after = dicts_to_multiset(expected_rows, columns)
    assert dicts_to_multiset(result.rows.collect(), columns) == after

    changed_rows = [
        dict(zip(columns, row)) for row in (before - after) + (after - before)
    ]
    for key_columns in (spec.layout.decided_by, columns):
        reported_changes = dicts_to_multiset(
            result.changed(key_columns).collect(), key_columns
        )
        assert set(dicts_to_multiset(changed_rows, key_columns)) <= set(
            reported_changes
        )


def test_wrap_year_lets_january_run_replace_december(spark):
    base_row = {"service_id": "a", "table_name": "stock"}
    policies = [base_row | {"sync_id": 1, "run_date": "2021-01-04", "mode": "month"}]
    rows = [
        base_row | {"sync_id": i, "period_year": 2020, "period_month": 12}
        for i in (None, 1)
    ]
    refresh = make_table_refresh(
        spark, replace(PERIOD_BALANCES, wrap_year=True), rows, policies
    )
    assert_rows(refresh.apply(Scratch(spark)).rows.select("sync_id"), (1,))


def test_table_specs_are_parsed_from_json():
    articles_spec, keys_spec, items_spec = parse_table_specs(
        """[{"name": "articles", "date_columns": ["created_at", "modified_at"],
             "key": ["article_id"], "newest_by": ["modified_at"]},
            {"name": "article_keys", "parent": "articles"},
            {"name": "pos_items", "date_columns": ["sale_date"],
             "layout": {"split_by": ["sale_date"], "sort_by": ["service_id"],
                        "service_buckets": 2}}]"""
    )
    assert (articles_spec, keys_spec, items_spec) == (ARTICLES, ARTICLE_KEYS, POS_ITEMS)


@pytest.mark.parametrize(
    "settings",
    [
        '[{"name": "keys", "parent": "articles"}]',
        '[{"name": "a"}, {"name": "b", "parent": "a"}]',
        '[{"name": "a", "period_columns": ["year"]}]',
        '[{"name": "a", "period_columns": ["y", "m"], "date_columns": ["day"]}]',
        '[{"name": "a", "layout": {"per": "week"}}]',
    ],
)
def test_invalid_table_specs_are_rejected(settings):
    with pytest.raises(ValueError):
        parse_table_specs(settings)
