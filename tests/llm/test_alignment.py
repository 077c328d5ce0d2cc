"""Test token alignment against the tokenizer libraries and a brute-force pairwise comparison."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nightload.llm import alignment
from nightload.llm.alignment import (
    LIST_COLUMNS,
    align_batch,
    align_tokens,
    find_common_boundaries,
    count_links,
    expand_links,
)
from nightload.llm.queries import (
    BYTE_VOCABULARY,
    PIECE_VOCABULARY,
    read_table,
    token_alignments,
    tokenizer_file,
)
from nightload.llm.vocabularies import load_vocabulary
from tests.llm.support import collect_by_id, make_corpus
from tests.support import assert_rows

VOCABULARY_NAMES = BYTE_VOCABULARY, PIECE_VOCABULARY
TEXT_FRAGMENTS = [
    *" \n\t.'",
    "  ",
    "the",
    "Tokenization",
    "'s",
    "12345",
    "é",
    "日本",
    "🙂",
    " ",
    "\0",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>", "\r\n", "﻿", "�"]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_path, b_path = (
        str(Path(os.environ["TOKENIZER_DIR"]) / name) for name in VOCABULARY_NAMES
    )
    tokenizer = Tokenizer.from_file(a_path)
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=b_path)


@cache
def vocabularies() -> list:
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    return [
        load_vocabulary(name, (tokenizer_dir / name).read_bytes())
        for name in VOCABULARY_NAMES
    ]


def plain_alignment(text: str | None) -> dict[str, list[int]]:
    """Compute a reference alignment by linking the two tokens that cover each byte."""
    tokenizer, sp = libraries()
    encoded = tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = sp.encode(text or "")
    pieces = [
        bytes.fromhex(piece[3:5]) if sp.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in zip(b_ids, sp.id_to_piece(b_ids))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return dict.fromkeys(LIST_COLUMNS, [])
    tokenizations = encoded.tokens, pieces
    a_ends, b_ends = (list(accumulate(map(len, tokens))) for tokens in tokenizations)
    common_ends = set(a_ends) & set(b_ends)
    boundaries = (
        [n for n, end in enumerate(ends, 1) if end in common_ends]
        for ends in (a_ends, b_ends)
    )
    byte_to_token = (
        [i for i, token in enumerate(tokens) for _ in token] for tokens in tokenizations
    )
    links = map(list, zip(*sorted(set(zip(*byte_to_token, strict=True)))))
    return dict(zip(LIST_COLUMNS, [encoded.ids, b_ids, *boundaries, *links]))


def reference_counts(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected rows for the token id pair counts and the per-document statistics."""
    aligned = [(doc_id, *plain_alignment(text).values()) for doc_id, text in rows]
    doc_pairs = [
        [(a[i], b[j]) for i, j in zip(*links)] for _, a, b, _, _, *links in aligned
    ]
    counts = Counter(p for pairs in doc_pairs for p in pairs)
    max_counts = Counter()
    documents = []
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, a, b, a_bounds, b_bounds, *_), pairs in zip(aligned, doc_pairs):
        a_groups, b_groups = (
            [
                ",".join(map(str, ids[start:end]))
                for start, end in pairwise([0, *bounds])
            ]
            for ids, bounds in ((a, a_bounds), (b, b_bounds))
        )
        serialized = ";".join(map("|".join, zip(a_groups, b_groups)))
        sizes = len(a), len(b), len(a_bounds), len(pairs)
        n_best = sum(counts[pair] == max_counts[pair[1]] for pair in pairs)
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        documents.append((doc_id, *sizes, n_best, sum(map(counts.get, pairs)), digest))
    return [
        (*pair, n, n == max_counts[pair[1]]) for pair, n in counts.items()
    ], documents


@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "▁"]) | st.text(max_size=3)),
        max_size=5,
    )
)
@settings(max_examples=300, deadline=None)
def test_batch_alignment_matches_tokenizer_libraries(fragments):
    texts = list(map("".join, fragments))
    prefixed = pa.array([f" {text}" for text in texts], pa.string())
    aligned = align_batch(
        pa.record_batch({"doc_id": prefixed, "text": prefixed}), *vocabularies()
    )
    actual = [
        row for batch in aligned for row in batch.select(LIST_COLUMNS).to_pylist()
    ]
    assert actual == list(map(plain_alignment, texts))


@given(st.sets(st.integers(1, 29)), st.sets(st.integers(1, 29)))
@settings(deadline=None)
def test_expand_links_returns_all_overlapping_pairs(a_splits, b_splits):
    ends = [
        np.array([*sorted(splits), 30], np.int32) for splits in (a_splits, b_splits)
    ]
    a_spans, b_spans = (
        list(enumerate(pairwise([0, *token_ends]))) for token_ends in ends
    )
    overlapping = [
        (i, j) for i, a in a_spans for j, b in b_spans if a[0] < b[1] and b[0] < a[1]
    ]
    a_links, b_links, _ = expand_links(*ends, *find_common_boundaries(*ends))
    assert list(zip(a_links, b_links)) == overlapping


def test_expands_large_group_without_pairwise_comparison():
    n_bytes = 2_000_000
    ends = [
        np.append(np.arange(start, n_bytes, 2), n_bytes).astype(np.int32)
        for start in (1, 2)
    ]
    a_links, _, offsets = expand_links(*ends, *find_common_boundaries(*ends))
    assert (len(a_links), offsets.tolist()) == (n_bytes, [0, n_bytes])


def test_count_links_handles_edge_cases_ties_and_duplicates(spark):
    rng = random.Random(1)
    rows = list(
        enumerate(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(20))) for _ in range(80)
        )
    )
    rows += [
        (100, None),
        (101, ""),
        (102, "a▁b"),
        (None, "no id"),
        *[(103, "twice")] * 2,
    ]
    rows += [(103, "another text"), (104, "long text, " * 30_000), (105, "x" * 50_000)]
    counts = count_links(
        make_corpus(spark, *rows), *map(tokenizer_file, VOCABULARY_NAMES)
    )
    expected_pairs, expected_documents = reference_counts(rows)
    assert (
        max(Counter(b_id for _, b_id, _, is_best in expected_pairs if is_best).values())
        > 1
    )
    assert_rows(counts.pairs, *expected_pairs)
    reordered_df = counts.documents.selectExpr(
        "* EXCEPT (groups_sha256)", "groups_sha256"
    )
    assert_rows(reordered_df, *expected_documents)


def test_align_tokens_returns_ids_groups_and_links_per_row(spark):
    texts = dict(
        enumerate(
            [None, "", "Tokenization 12345 日本🙂", "wordy " * 400_000, "the end"]
        )
    )
    aligned_df = align_tokens(
        make_corpus(spark, *texts.items()).coalesce(1),
        *map(tokenizer_file, VOCABULARY_NAMES),
    )
    expected = {i: tuple(plain_alignment(text).values()) for i, text in texts.items()}
    assert collect_by_id(aligned_df, *LIST_COLUMNS) == expected


def test_count_links_handles_null_text_and_empty_input(spark):
    def run_count_links(*rows):
        return count_links(
            make_corpus(spark, *rows), *map(tokenizer_file, VOCABULARY_NAMES)
        )

    assert_rows(run_count_links((1, None)).documents, (1, 0, 0, 0, 0, "", 0, 0))
    assert_rows(run_count_links().documents)


def test_count_links_limits_arrow_batch_size(spark, monkeypatch):
    original_aligner = alignment._aligner
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def check_batch_size(batch):
        if batch.nbytes > 2 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def make_checked_aligner(*args):
        align = original_aligner(*args)
        return lambda batches: align(map(check_batch_size, batches))

    monkeypatch.setattr(alignment, "_aligner", make_checked_aligner)
    original_value = spark.conf.get(conf_key)
    text = "Tokenization, " * 1000
    n_rows = 300
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id AS doc_id", f"'{text}' AS text"
    )
    counts = count_links(df, *map(tokenizer_file, VOCABULARY_NAMES))
    [(_, *sizes, n_best, count_sum, digest)] = reference_counts([(0, text)])[1]
    expected = [(i, *sizes, digest, n_best, n_rows * count_sum) for i in range(n_rows)]
    assert_rows(counts.documents, *expected)
    assert spark.conf.get(conf_key) == original_value


def test_encoding_unseen_words_has_bounded_peak_memory():
    model_path = Path(os.environ["TOKENIZER_DIR"]) / PIECE_VOCABULARY
    vocabulary = load_vocabulary(model_path.name, model_path.read_bytes())
    text = " ".join(map(str, range(100_000, 200_000)))
    tracemalloc.start()
    try:
        ids, _ = vocabulary.encode(pa.array([f" {text}"]))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids.tolist() == libraries()[1].encode(text)
    assert peak < 25 * len(text)


def test_token_alignments_query_matches_reference(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert_rows(token_alignments(spark, data_dir), *reference_counts(rows)[1])
