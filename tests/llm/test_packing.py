"""Tests that sequence packing chooses optimal cuts and preserves token IDs."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightload.llm import tokens
from nightload.llm.packing import (
    SEQUENCE_BITS,
    PackingConfig,
    find_optimal_cuts,
    pack,
    assemble_sequences,
)
from nightload.llm.tokens import Encoder
from tests.llm.support import make_corpus, random_words

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "a",
    "the",
    "'s",
]
FRAGMENTS += ["'", ".", "1", "é", "語", "😀", "<|endoftext|>", "<|", "\x00", "—"]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(tokenizer_file().read_text())


def reference_token_ids(encoder: Encoder, text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encodes(encoder: Encoder, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_token_ids(encoder, text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    assert_encodes(encoder, texts)


def test_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    for seed in range(5):
        assert_encodes(encoder, [" ".join(random_words(random.Random(seed), 200, 300))])


def test_other_tokenizers_fall_back_to_full_text_encoding():
    assert_encodes(
        Encoder(tokenizer_file("word_bpe_49k.json").read_text()), ["One.  Two", ""]
    )


def test_splits_sentences_at_punctuation_before_space_and_at_newlines(encoder):
    ids = np.array(reference_token_ids(encoder, 'It costs 3.50 now. "Why?" No.\nEnd'))
    sentences = [
        encoder.tokenizer.decode(part)
        for part in np.split(ids, encoder.sentence_starts(ids))
    ]
    assert sentences == ["It costs 3.50 now.", ' "Why?"', " No.\n", "End"]


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_cuts_minimize_cost(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in pairwise(cuts)
        )

    interior_cuts = (
        cuts
        for size in range(len(positions))
        for cuts in combinations(positions[1:-1], size)
    )
    min_cost = min(compute_cost([0, *cuts, positions[-1]]) for cuts in interior_cuts)
    assert (
        compute_cost(find_optimal_cuts(positions, list(penalties.values()), 10))
        == min_cost
    )


def test_packs_every_token_exactly_once_in_order(spark, encoder):
    rng = random.Random(0)
    sentences = [
        " ".join(random_words(rng, rng.randrange(1, 6))) + "." for _ in range(50)
    ]
    rows = [
        (i, " ".join(rng.choices(sentences, k=rng.randrange(30))))
        for i in range(-5, 60)
    ]
    rows += [
        (60, None),
        (61, ""),
        (62, "é語" * 9000),
        (70, "Twice."),
        (70, "Twice."),
        (None, "x"),
    ]
    config = PackingConfig(length=128, shard_bytes=5000)
    chunks_df = pack(make_corpus(spark, *rows), str(tokenizer_file()), config)
    sorted_chunks = chunks_df.orderBy("sequence_id", "offset").collect()

    docs = defaultdict(list)
    packed = defaultdict(list)
    for chunk in sorted_chunks:
        doc = docs[chunk.doc_id, chunk.copy_no]
        sequence = packed[chunk.sequence_id]
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (chunk.start, chunk.offset, chunk.length) == (
            len(doc),
            len(sequence),
            len(ids),
        )
        doc += ids
        sequence += ids
    assert list(docs.values()) == [
        reference_token_ids(encoder, text) + [0] for _, text in rows[:-1]
    ]
    assert all(
        chunk.doc_tokens == len(docs[chunk.doc_id, chunk.copy_no])
        for chunk in sorted_chunks
    )
    assert sum(map(len, packed.values())) > 0.95 * 128 * len(packed)

    assembled = {
        row[0]: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(chunks_df, 128, 7).collect()
    }
    assert assembled == {
        sequence_id: ids + [7] * (128 - len(ids)) for sequence_id, ids in packed.items()
    }
    repacked_df = pack(
        make_corpus(spark, *reversed(rows)), str(tokenizer_file()), config
    )
    assert repacked_df.orderBy("sequence_id", "offset").collect() == sorted_chunks


def test_hot_key_is_spread_across_shards_with_consecutive_copy_numbers(spark, encoder):
    rows = [(i, f"Text {i:04}") for i in range(100) if i != 50]
    rows += [(50, "Same text")] * 150 + [(50, f"Copy {i:04}") for i in range(50)]
    config = PackingConfig(length=32, shard_bytes=200)
    chunks, repacked_chunks = (
        pack(make_corpus(spark, *input_rows), str(tokenizer_file()), config).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert sorted(chunks) == sorted(repacked_chunks)

    docs = defaultdict(tuple)
    for chunk in sorted(chunks):
        docs[chunk.doc_id, chunk.copy_no] += tuple(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    assert Counter(docs.values()) == Counter(
        (*reference_token_ids(encoder, text), 0) for _, text in rows
    )
    assert [copy_no for doc_id, copy_no in docs if doc_id == 50] == list(range(200))
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)
    docs_per_shard = Counter(
        chunk.sequence_id >> SEQUENCE_BITS for chunk in chunks if chunk.start == 0
    )
    assert max(docs_per_shard.values()) == 20


def test_document_is_not_split_unless_it_saves_a_sequence(spark):
    docs_df = make_corpus(
        spark, (1, "One two. Three four."), (2, "Five six. Seven eight.")
    )
    chunks_df = pack(docs_df, str(tokenizer_file()), PackingConfig(length=10))
    assert sorted(chunks_df.select("doc_id", "length", "offset").collect()) == [
        (1, 7, 0),
        (2, 7, 0),
    ]


def test_empty_input_returns_no_chunks(spark):
    assert pack(make_corpus(spark), str(tokenizer_file())).collect() == []
