"""Tests for loading delimited files into a typed table and tracking landed files."""

import os
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from nightload.sources.landed_files import read_csv, write_csv
from nightload.sources.scratch import Scratch
from tests.support import assert_rows, make_df

EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "NULL",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "a\r\nb",
    "\r",
    "\n",
    "#",
    "é🌶",
]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text('a ,"\\\r\n\t#é🌶'), min_size=50, max_size=100))
@example(EDGE_CASE_VALUES)
def test_csv_round_trip_preserves_arbitrary_text(spark, texts):
    rows = [(text, str(i), text) for i, text in enumerate(texts)]
    with Scratch(spark) as scratch:
        write_csv(
            make_df(spark, "a STRING, n STRING, b STRING", *rows), scratch.path("files")
        )
        result_df = read_csv(spark, [scratch.path("files")], ["a", "n", "b"])
        assert_rows(result_df.select("a", "n", "b"), *rows)


@pytest.fixture
def inbox(tmp_path) -> Path:
    input_dir = tmp_path / "año 2020"
    input_dir.mkdir()
    # The malformed rows are synthetic test data.
    (input_dir / "a [1].csv").write_text(
        "id,day,note\n1,0000-00-00, x \nn/d,,\n3,2021-02-30,\n4,\n"
    )
    (input_dir / "b%20.csv").write_text('id,day,note\n5,2021-01-05,""\n,,\n')
    (input_dir / "c.csv").write_text("id,day,note\n")
    (input_dir / "_SUCCESS").write_text("done")
    return input_dir
