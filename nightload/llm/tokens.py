"""Encode texts as token ids with a ``tokenizers`` vocabulary and detect sentence boundaries."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from nightload.llm.arrays import (
    byte_lengths,
    split_bytes,
    concat_bytes,
    sizes_to_offsets,
)

REMEMBERED_WORDS = 1_000_000
# Also limit the cache size in bytes, since a text without spaces is one long word.
MAX_CACHE_BYTES = 24 << 20
# The cache is paged so that inserting or evicting words doesn't copy all the other entries.
PAGE_BYTES = 512 << 10
PAGE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
WORDS_PER_TEXT = 64
TEXTS_PER_CALL = 64
SENTENCE_END = re.compile(r"""[.!?…]["'”’)\]]*$""")
# Special tokens of this form contain no word boundary, so they are never split.
SPECIAL_TOKEN_PATTERN = re.compile(r"<\|\w+\|>", re.ASCII)
HARD_SENTENCE_END = re.compile(r"[\n。！？]$")


class CachedWordEncoder:
    """Encodes texts word by word, caching each word's token ids."""

    def __init__(self):
        self._pages: list[pa.RecordBatch] = []

    def encode(
        self, texts: pa.Array, is_boundary: np.ndarray, encode_words: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets, given a byte-level mask of word boundaries.

        ``encode_words`` returns the ids of each uncached word as packed 32-bit integers.
        """
        text_offsets = sizes_to_offsets(byte_lengths(texts))
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._look_up(split_bytes(concat_bytes(texts), boundaries), encode_words)
        offsets = sizes_to_offsets(byte_lengths(ids) // 4)[
            np.searchsorted(boundaries, text_offsets)
        ]
        return concat_bytes(ids).view(np.uint32), offsets

    def _look_up(self, words: pa.Array, encode_words: Callable) -> pa.Array:
        dict_array = words.dictionary_encode()
        cache = pa.Table.from_batches(self._pages, PAGE_SCHEMA)
        # It is cheaper to hash the batch's few words and probe with the many cached ones.
        batch_indices = pc.index_in(cache["word"], dict_array.dictionary)
        hits = batch_indices.drop_null().to_numpy()
        slots = np.full(len(dict_array.dictionary), -1, np.int32)
        slots[hits] = np.arange(len(hits))
        misses = dict_array.dictionary.filter(slots < 0)
        slots[slots < 0] = len(hits) + np.arange(len(misses))
        new = pa.record_batch([misses, encode_words(misses)], schema=PAGE_SCHEMA)
        ids = pa.concat_arrays(
            [*cache["ids"].filter(batch_indices.is_valid()).chunks, new["ids"]]
        )
        self._remember(new)
        return ids.take(slots[dict_array.indices.to_numpy()])

    def _remember(self, new: pa.RecordBatch) -> None:
        if self._pages and self._pages[-1].nbytes < PAGE_BYTES:
            new = pa.concat_batches([self._pages.pop(), new])
        self._pages.append(new)
        while (
            sum(map(len, self._pages)) > REMEMBERED_WORDS
            or sum(page.nbytes for page in self._pages) > MAX_CACHE_BYTES
        ):
            # Evict from between the oldest and newest pages, which tend to hold the frequent words.
            del self._pages[len(self._pages) * 3 // 4]


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A byte-level BPE doesn't merge across word boundaries. With such a tokenizer, texts are split
    into words and only uncached words are encoded, which is several times faster.

    Args:
        definition: The content of the tokenizer's JSON file.
        plain_specials: Whether to treat special token strings as ordinary text.
    """

    def __init__(self, definition: str, plain_specials: bool = False):
        self.definition = definition
        self.plain_specials = plain_specials
        self._memory = CachedWordEncoder()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = self.plain_specials
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._splits_at_words:
            return self._encode_whole(texts.to_pylist())
        data = concat_bytes(texts)
        return self._memory.encode(
            texts, _word_starts(data) | _word_ends(data), self._encode_words
        )

    def sentence_starts(self, ids: np.ndarray) -> np.ndarray:
        """Return positions after a line break, or after end punctuation followed by whitespace."""
        soft_end, hard_end, leading_space = self._token_kinds
        positions = np.flatnonzero((soft_end | hard_end)[ids[:-1]]) + 1
        return positions[
            hard_end[ids[positions - 1]] | (leading_space & ~hard_end)[ids[positions]]
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word by token byte length."""
        data = concat_bytes(words)
        sizes = byte_lengths(words)
        offsets = sizes_to_offsets(sizes)
        joins_previous = _word_starts(data)[offsets[:-1]] & (sizes > 1)
        joins_previous[::WORDS_PER_TEXT] = False
        texts = split_bytes(data, np.append(offsets[:-1][~joins_previous], len(data)))
        ids, _ = self._encode_whole(texts.cast(pa.string()).to_pylist())
        return split_bytes(
            ids, np.searchsorted(sizes_to_offsets(self._token_sizes[ids]), offsets)
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        chunks, counts = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[start : start + TEXTS_PER_CALL]
            ids = [
                e.ids
                for e in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            chunks.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            counts += map(len, ids)
        return np.concatenate(chunks), sizes_to_offsets(counts)

    @cached_property
    def _splits_at_words(self) -> bool:
        settings = json.loads(self.definition)
        pre_tokenizer = settings["pre_tokenizer"] or {}
        model = settings["model"]
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or settings["normalizer"])
            and not (
                model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and sum(len(token) == 1 for token in model["vocab"]) == 256
            and all(
                SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
                and not (token["lstrip"] or token["rstrip"])
                for token in settings["added_tokens"]
            )
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """The byte length of each token. A byte-level vocabulary uses one character per byte."""
        ids = range(self.tokenizer.get_vocab_size())
        return np.array([len(self.tokenizer.id_to_token(i)) for i in ids])

    @cached_property
    def _token_kinds(self) -> np.ndarray:
        """Masks by token id: possible sentence end, definite sentence end, leading whitespace."""
        ids = range(self.tokenizer.get_vocab_size())
        # Some decoders strip the leading space at the start of a text, so also decode each token
        # twice in a row to reveal it.
        singles, pairs = ([self.tokenizer.decode([i] * n) for i in ids] for n in (1, 2))
        return np.array(
            [
                [SENTENCE_END.search(token) is not None for token in singles],
                [HARD_SENTENCE_END.search(token) is not None for token in singles],
                [
                    pair[len(token) :][:1].isspace()
                    for token, pair in zip(singles, pairs)
                ],
            ]
        )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets (end included) where a space-prefixed word starts."""
    mask = np.zeros(len(data) + 1, bool)
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    is_non_space = (data > ord(" ")) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    mask[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    return mask


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets (end included) where a word ends.

    Marks offsets where punctuation follows a letter, and both sides of an isolated newline.
    """
    mask = np.zeros(len(data) + 1, bool)
    printable_index = data - np.uint8(ord("!"))
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    mask[1:-1] = is_letter[:-1] & (printable_index[1:] <= ord("/") - ord("!"))
    is_printable = printable_index <= ord("~") - ord("!")
    is_single_newline = is_printable[:-2] & (data[1:-1] == ord("\n")) & is_printable[2:]
    mask[1:-2] |= is_single_newline
    mask[2:-1] |= is_single_newline
    return mask
