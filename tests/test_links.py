"""Compare chain roots and connected components with pure Python reference implementations."""

import random
from collections import defaultdict

from nightload.operators.links import find_chain_roots, group_articles_by_barcode
from tests.support import assert_rows, make_df

KEYS_SCHEMA = "service_id STRING, article_id BIGINT, key_role STRING, key_code STRING"


def reference_lineage(origins: dict, start: int) -> tuple:
    path = [start]
    while origins[path[-1]] in origins:
        if origins[path[-1]] in path:
            return start, None, None, "loop"
        path.append(origins[path[-1]])
    return (
        start,
        path[-1],
        len(path) - 1,
        "complete" if origins[path[-1]] is None else "dangling",
    )


def test_find_chain_roots_handles_complete_dangling_and_cyclic_chains(spark):
    rng = random.Random(7)
    origins = {n: rng.choice([None, -1, *rng.sample(range(60), 8)]) for n in range(60)}
    origins |= {n: n - 1 for n in range(101, 170)} | {100: None}
    origins |= {200: 200, 201: 200, 210: 211, 211: 212, 212: 210, 213: 212}
    origins |= {n: 150 for n in range(300, 370)}
    edges_df = make_df(spark, "id BIGINT, origin_id BIGINT", *origins.items())
    assert_rows(
        find_chain_roots(edges_df, "id", "origin_id"),
        *(reference_lineage(origins, n) for n in origins),
    )


def reference_article_groups(keys: list[tuple]) -> list[tuple]:
    components = {(s, a): {(s, a)} for s, a, _, _ in keys if a is not None}
    articles_by_barcode = defaultdict(list)
    for service, article, role, code in keys:
        if (
            article is not None
            and role == "barcode"
            and (code or "").strip(" ").strip("0")
        ):
            articles_by_barcode[code.strip(" ")].append((service, article))
    for articles in articles_by_barcode.values():
        merged = set().union(*(components[article] for article in articles))
        components |= dict.fromkeys(merged, merged)
    return [
        (*article, *min(members), len(members))
        for article, members in components.items()
    ]


def test_articles_are_grouped_transitively_by_barcode(spark):
    rng = random.Random(11)
    codes = [None, "", " 000 ", "0 0", *map(str, range(90)), " 7", "7 "]
    roles = ["barcode"] * 4 + ["Barcode", "main", None]
    keys = [
        tuple(map(rng.choice, ["abé", [None, *range(25)], roles, codes]))
        for _ in range(150)
    ]
    path = rng.sample(range(1000, 1040), 40)
    keys += [
        ("path", n, "barcode", str(code)) for n in range(39) for code in path[n : n + 2]
    ]
    keys += [(f"shop{n}", 1, "barcode", "everywhere") for n in range(100)]
    assert_rows(
        group_articles_by_barcode(make_df(spark, KEYS_SCHEMA, *keys)),
        *reference_article_groups(keys),
    )


def test_unlinked_articles_form_singleton_groups(spark):
    keys_df = make_df(
        spark, KEYS_SCHEMA, ("a", 1, "main", "x"), ("b", 1, "barcode", "x")
    )
    assert_rows(
        group_articles_by_barcode(keys_df), ("a", 1, "a", 1, 1), ("b", 1, "b", 1, 1)
    )
