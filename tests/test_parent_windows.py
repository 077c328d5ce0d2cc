"""Tests for finding parent keys in a child table's refresh windows, for short and long backlogs."""

from datetime import date, timedelta
from random import Random

import pytest

from nightload.operators import parents
from nightload.operators.slices import BEFORE_ALL_RUNS
from nightload.sources.scratch import Scratch
from nightload.specs import ARTICLES
from tests.support import assert_rows, make_df

ROW_SCHEMA = (
    "service_id STRING, article_id INT, _run BIGINT, created_at DATE, modified_at DATE"
)
POLICIES_SCHEMA = (
    "service_id STRING, sync_id BIGINT, _mode STRING, _as_of DATE, _days INT"
)


def day(number: int | None) -> str | None:
    return None if number is None else str(date(2020, 12, 28) + timedelta(number))


def test_short_backlog_is_not_expanded_into_days(spark, monkeypatch):
    monkeypatch.delattr(parents, "windows_by_day")
    versions_df = make_df(
        spark, ROW_SCHEMA, *(("a", n, BEFORE_ALL_RUNS, day(n), None) for n in (1, 5))
    )
    policies_df = make_df(spark, POLICIES_SCHEMA, ("a", 7, "window", day(6), 2))
    keys_df = parents.find_parent_keys_in_window(
        ARTICLES, versions_df, policies_df, policies_df, Scratch(spark)
    )
    assert_rows(keys_df, ("a", 5, 7))


@pytest.mark.parametrize("most_listed", [8, 512])
def test_short_and_long_backlogs_match_sequential_replay(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(parents, "MAX_LISTED_POLICIES", most_listed)
    rng, rows, policies, expected = Random(0), [], ([], []), {}

    def append_versions(service: str, sync_id: int, keys: list[int]) -> list[tuple]:
        versions = [(key, rng.choices([None, *range(9)], k=2)) for key in keys]
        rows.extend((service, key, sync_id, *map(day, days)) for key, days in versions)
        return versions

    for service in map(str, range(30)):
        stored = append_versions(service, BEFORE_ALL_RUNS, rng.choices(range(6), k=6))
        for sync_id in range(rng.randrange(14)):
            run_day, in_window = rng.randrange(9), []
            for policy_rows in policies:
                mode = rng.choice(["window"] * 4 + ["full", "none"])
                span = rng.randrange(3)
                policy_rows.append(
                    (
                        service,
                        sync_id,
                        mode,
                        day(run_day),
                        span if mode == "window" else None,
                    )
                )
                window = set(
                    range(run_day - span, run_day + 1) if mode == "window" else ()
                )
                in_window.append(
                    [version for version in stored if window.intersection(version[1])]
                )
            expected |= {(service, key): sync_id for key, _ in in_window[1]}
            keys = rng.sample(range(6), 2)
            purged = stored if policies[0][-1][2] == "full" else in_window[0]
            stored = [v for v in stored if v not in purged and v[0] not in keys]
            stored += append_versions(service, sync_id, keys)

    policy_dfs = (
        make_df(spark, POLICIES_SCHEMA, *policy_rows) for policy_rows in policies
    )
    versions_df = make_df(spark, ROW_SCHEMA, *rows)
    keys_df = parents.find_parent_keys_in_window(
        ARTICLES, versions_df, *policy_dfs, Scratch(spark)
    )
    latest_df = keys_df.groupBy("service_id", "article_id").max("sync_id")
    assert_rows(latest_df, *((*key, sync_id) for key, sync_id in expected.items()))
