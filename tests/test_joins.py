"""Compare as-of and substring joins with nested-loop reference implementations."""

import random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from nightload.operators.joins import as_of_join, contains_join
from tests.support import assert_rows, make_df

LETTERS = "ab^]\\-.é🌶\n"


@pytest.mark.parametrize("forward", [True, False])
def test_as_of_join_finds_nearest_match_per_key(spark, forward):
    rng = random.Random(3)
    left_rows = [(rng.choice("abc"), rng.randrange(20)) for _ in range(100)]
    right_rows = [(rng.choice("abd"), rng.randrange(20)) for _ in range(20)]

    def find_nearest(join_key, left_ts):
        candidates = [
            ts
            for key, ts in right_rows
            if key == join_key and (ts > left_ts) == forward
        ]
        return (min if forward else max)(candidates, default=None)

    left_df = make_df(spark, "g STRING, at INT", *left_rows)
    right_df = make_df(spark, "g STRING, m INT", *right_rows)
    joined_df = as_of_join(left_df, right_df, ["g"], "at", "m", forward)
    assert_rows(joined_df, *((*row, find_nearest(*row)) for row in left_rows))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(LETTERS + "/A", max_size=12), min_size=30, max_size=50),
    st.sets(st.text(LETTERS, min_size=1, max_size=3), min_size=10, max_size=20),
)
@example(
    ["aaaa", "", "x/s1/s10", "S1"], {"", "aa", "s1", "s10", "longer than any text"}
)
@example(["a", ""], {""})
@example(["a"], set())
def test_contains_join_matches_each_substring_once_per_text(spark, texts, needles):
    left_df = make_df(spark, "text STRING", *((text,) for text in texts))
    right_df = make_df(spark, "needle STRING", *((needle,) for needle in needles))
    assert_rows(
        contains_join(left_df, "text", right_df, "needle").select("text", "needle"),
        *((text, needle) for text in texts for needle in needles if needle in text),
    )
