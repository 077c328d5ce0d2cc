"""The root table's refresh window cascades to its descendants, as if runs were applied in order."""

import json
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from nightload.plans.holds import PARENT_MODE_MISMATCH
from nightload.plans.setup import initial_load
from nightload.plans.sync import run_sync
from nightload.specs import sort_by_dependency, parse_table_specs
from tests.support import (
    assert_rows,
    to_multiset,
    make_df,
    open_refusals,
    seed_services,
    table,
)

# Child tables are listed first to check that the order of the settings does not matter.
CHILD_SETTINGS = {"key": ["id"], "cascade": True}
SETTINGS = [
    CHILD_SETTINGS
    | {"name": "notes", "parent": "taxes", "references": {"about": "id"}, "key": []},
    CHILD_SETTINGS | {"name": "taxes", "parent": "lines", "references": {"line": "id"}},
    CHILD_SETTINGS | {"name": "lines", "parent": "heads", "references": {"head": "id"}},
    {"name": "heads", "key": ["id"], "date_columns": ["day"]},
]
# The column after service_id, sync_id and id: a date for the root table, otherwise a foreign key.
LINK_COLUMNS = {
    "heads": "day DATE",
    "lines": "head INT",
    "taxes": "line BIGINT",
    "notes": "about BIGINT",
}
DAYS = [date(2021, 1, day) for day in range(1, 10)]


def documents(
    rng: random.Random, service_id: str, sync_id: int | None
) -> dict[str, list[tuple]]:
    """Generate a few complete documents. IDs often collide, so some rows get reparented."""
    header_ids = rng.sample(range(6), rng.randrange(4))
    rows = {
        "heads": [(service_id, sync_id, i, str(rng.choice(DAYS))) for i in header_ids]
    }
    for parent, child in zip(LINK_COLUMNS, list(LINK_COLUMNS)[1:]):
        ids = rng.sample(range(12), rng.randrange(6)) if rows[parent] else []
        rows[child] = [
            (service_id, sync_id, i, rng.choice(rows[parent])[2]) for i in ids
        ]
    return rows


def apply_run(
    stored: dict, batch: dict, service_id: str, start_date: date, end_date: date
) -> None:
    replaced_ids = None
    for name in LINK_COLUMNS:
        service_rows = [row for row in stored[name] if row[0] == service_id]
        if replaced_ids is None:
            purged = [
                row
                for row in service_rows
                if str(start_date) <= row[3] <= str(end_date)
            ]
        else:
            purged = [row for row in service_rows if row[3] in replaced_ids]
        replaced_ids = {row[2] for row in purged + batch[name]}
        to_delete = (
            purged
            if name == "notes"
            else [row for row in service_rows if row[2] in replaced_ids]
        )
        stored[name] = [row for row in stored[name] if row not in to_delete] + batch[
            name
        ]


def test_refresh_cascades_through_four_levels_without_orphans(spark, landing, store):
    def make_table_df(name: str, rows: list[tuple]):
        return make_df(
            spark,
            f"service_id STRING, sync_id BIGINT, id BIGINT, {LINK_COLUMNS[name]}",
            *rows,
        )

    rng = random.Random(4)
    shops = [f"s{i}" for i in range(25)]
    specs = parse_table_specs(json.dumps(SETTINGS))
    initial_documents = [documents(rng, shop, None) for shop in shops]
    expected = {
        name: [row for docs in initial_documents for row in docs[name]]
        for name in LINK_COLUMNS
    }
    seed_services(store, *({"service_id": shop} for shop in shops))
    for spec in specs:
        initial_load(store, spec, make_table_df(spec.name, expected[spec.name]))
    landed, sync_runs, run_tables = {name: [] for name in LINK_COLUMNS}, [], []
    for sync_id in range(80):
        shop, day, lookback_days = (
            rng.choice(shops),
            rng.choice(DAYS),
            rng.randint(0, 4),
        )
        batch, comment = documents(rng, shop, sync_id), str(lookback_days or -1)
        date_range = (
            (day - timedelta(lookback_days), day)
            if lookback_days
            else (date.min, date.max)
        )
        apply_run(expected, batch, shop, *date_range)
        sync_runs.append(
            {"sync_id": sync_id, "service_id": shop, "synced_at_utc": f"{day}T22:00:00"}
        )
        run_tables += [
            {"sync_id": sync_id, "table_name": name, "comment1": comment}
            for name in LINK_COLUMNS
        ]
        landed = {name: rows + batch[name] for name, rows in landed.items()}
    sync_runs.append(
        {"sync_id": 99, "service_id": "s0", "synced_at_utc": "2021-01-09T22:00:00"}
    )
    run_tables.append({"sync_id": 99, "table_name": "heads", "comment1": "-1"})
    landing.replace_all(
        {name: make_table_df(name, rows) for name, rows in landed.items()}
        | {"sync_runs": table(spark, "sync_runs", *sync_runs)}
        | {
            "run_tables": table(
                spark, "run_tables", *(row | {"row_id": 1} for row in run_tables)
            )
        }
    )

    run_sync(landing, store, specs)
    assert {name: to_multiset(store.read(name)) for name in LINK_COLUMNS} == {
        name: Counter(rows) for name, rows in expected.items()
    }
    for parent, child in zip(LINK_COLUMNS, list(LINK_COLUMNS)[1:]):
        parent_keys = {
            (service_id, row_id) for service_id, _, row_id, _ in expected[parent]
        }
        assert (
            set()
            < {
                (service_id, parent_id)
                for service_id, _, _, parent_id in expected[child]
            }
            <= parent_keys
        )
    assert_rows(open_refusals(store), ("s0", 99, PARENT_MODE_MISMATCH + "lines"))


def test_sort_by_dependency_orders_parents_first():
    sorted_specs = sort_by_dependency(parse_table_specs(json.dumps(SETTINGS)))
    assert [(spec.name, *spec.foreign_key) for spec in sorted_specs] == [
        ("heads",),
        ("lines", "head"),
        ("taxes", "line"),
        ("notes", "about"),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"parent": "notes"},
        {"cascade": False},
        {"references": {"head": "day"}},
        {"key": []},
    ],
    ids=["a loop", "a broken chain", "no key is referred to", "a parent without a key"],
)
def test_rejects_invalid_table_hierarchies(change):
    settings = [
        entry | change if entry["name"] == "lines" else entry for entry in SETTINGS
    ]
    with pytest.raises(ValueError):
        parse_table_specs(json.dumps(settings))
