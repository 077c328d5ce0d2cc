"""Test exact deduplication against hand-computed results."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from nightload.llm.exact import drop_exact_duplicates, exact_duplicates, hash_128
from tests.llm.support import collect_by_id, make_corpus

LONG_TEXT = "word " * 50_000
ROWS = [
    *[
        (5, "a b"),
        (3, "a \t\r\n\v\fb"),
        (9, "a\nb"),
        (4, " a b"),
        (6, "A b"),
        (7, "a\u00a0b"),
    ],
    *[
        (11, None),
        (10, ""),
        (12, "  "),
        (13, LONG_TEXT + "x"),
        (14, LONG_TEXT + "y"),
        (15, LONG_TEXT + "x"),
    ],
    *[(5, "a b"), (None, "a b")],
]


# Hashing by length forces collisions, so distinct texts must be distinguished by their bytes.
@pytest.mark.parametrize("content_hash", [hash_128, F.length])
def test_keeps_smallest_id_per_duplicate_group(spark, content_hash):
    result = exact_duplicates(make_corpus(spark, *ROWS), content_hash=content_hash)
    groups = {
        "a b": [3, 5, 9],
        " a b": [4],
        "A b": [6],
        "a\u00a0b": [7],
        "": [10, 11],
        " ": [12],
    }
    groups |= {LONG_TEXT + "x": [13, 15], LONG_TEXT + "y": [14]}
    assert collect_by_id(result, "keep_id", "group_size", "kept", "text_sha256") == {
        doc_id: (ids[0], len(ids), doc_id == ids[0], sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    }


def test_deduplication_preserves_columns_and_original_text(spark):
    df = make_corpus(spark, *ROWS)
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns
    assert collect_by_id(deduped_df, "text") == {
        i: (dict(ROWS)[i],) for i in (3, 4, 6, 7, 10, 12, 13, 14)
    }


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_corpus(spark)).collect() == []
