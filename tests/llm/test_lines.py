"""Test deduplication of repeated line sequences against a brute-force search."""

import random
from hashlib import sha256

import pytest

from nightload.llm.lines import remove_repeated_lines
from nightload.llm.queries import read_table, repeated_lines
from tests.llm.support import collect_by_id, make_corpus, random_words


def brute_force(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        lines = texts[doc_id].split("\n") if texts[doc_id] else []
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed = set()
        for start in range(len(non_blank_indices) - length + 1):
            indices = non_blank_indices[start : start + length]
            window = tuple(lines[i].strip() for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id] = len(lines), sorted(removed), deduped_text
    return results


@pytest.mark.parametrize("length", [1, 3, 5])
def test_line_deduplication_matches_brute_force(spark, length):
    rng = random.Random(length)
    sample_lines = ["a", "b", "c c", "d", " a\r", "\vb\f", "", " ", "é", "u", "t"]
    long_doc_lines = random_words(rng, 20_000)
    texts = {
        i - 9: "\n".join(rng.choices(sample_lines, k=rng.randrange(40)))
        for i in range(60)
    }
    texts |= {
        100: "\n".join(long_doc_lines),
        101: "\n\n".join(long_doc_lines[70:99]),
        102: None,
        103: "",
        104: "z\n" * 9,
    }
    result = remove_repeated_lines(make_corpus(spark, *texts.items()), length)
    assert collect_by_id(result, "n_lines", "removed", "text") == brute_force(
        texts, length
    )


def test_removes_duplicate_lines_and_line_pairs_from_short_documents(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "b"),
        (3, "a\nb"),
        (4, "x\nc\ny\nx"),
        (5, "z"),
        (6, "u\nz\nv"),
    ]
    assert collect_by_id(remove_repeated_lines(make_corpus(spark, *rows)), "text") == {
        1: ("a\nb\nc",),
        2: ("",),
        3: ("",),
        4: ("x\ny",),
        5: ("z",),
        6: ("u\nv",),
    }


def test_query_keeps_only_first_occurrence_of_each_line(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_by_id(
        repeated_lines(spark, data_dir), "n_lines", "n_removed", "kept_sha256"
    ) == {
        doc_id: (n_lines, len(removed), sha256(deduped_text.encode()).hexdigest())
        for doc_id, (n_lines, removed, deduped_text) in brute_force(texts, 1).items()
    }


def test_duplicate_row_does_not_remove_its_own_lines(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "A\nx"),
        (None, "a\nb\nc"),
        (2, "x\na\nb\nc\ny"),
    ]
    assert collect_by_id(remove_repeated_lines(make_corpus(spark, *rows)), "text") == {
        1: ("a\nb\nc",),
        2: ("x\ny",),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_corpus(spark)).collect() == []
