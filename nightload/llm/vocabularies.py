"""Tokenizers that expose the bytes of each token, so that two tokenizations can be aligned."""

from functools import cached_property
from itertools import chain, count
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from nightload.llm.arrays import (
    split_batches_by_size,
    split_bytes,
    concat_bytes,
    sizes_to_offsets,
)
from nightload.llm.tokens import Encoder, CachedWordEncoder

# The symbol that SentencePiece uses for a space.
SPACE_MARK = "▁"
# SentencePiece takes and returns Python lists, which use about 50 times the memory of the text.
BYTES_PER_CALL = 64 << 10


class Vocabulary(Protocol):
    token_bytes: pa.Array

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-prefixed texts, returning concatenated token ids and per-text offsets."""


class ByteLevelVocabulary(Encoder):
    """A byte-level BPE tokenizer from the ``tokenizers`` library."""

    def __init__(self, definition: bytes):
        super().__init__(definition.decode(), plain_specials=True)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, decoded from the byte-level alphabet.

        The alphabet maps printable non-space bytes to themselves and the rest to code points from
        256 up. Tokens with characters outside the alphabet decode to empty bytes.
        """
        visible_mask = (
            chr(byte).isprintable() and byte != ord(" ") for byte in range(256)
        )
        substitutes = count(256)
        alphabet = {
            chr(b if is_visible else next(substitutes)): b
            for b, is_visible in enumerate(visible_mask)
        }
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        decoded = ([alphabet.get(char) for char in token or ""] for token in tokens)
        return pa.array(
            [b"" if None in values else bytes(values) for values in decoded],
            pa.binary(),
        )


class SentencePieceVocabulary:
    """A SentencePiece model that prepends a space to every text."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = self.processor.id_to_piece(list(range(len(self.processor))))
        self.token_bytes = pa.array(map(self._bytes_of, count(), pieces), pa.binary())
        self._splits_at_words = all(
            SPACE_MARK not in p.lstrip(SPACE_MARK) for p in pieces
        )
        self._memory = CachedWordEncoder()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, using the per-word cache if no piece spans a word boundary."""
        if not self._splits_at_words:
            return self._encode_whole(texts)
        is_space = concat_bytes(texts) == ord(" ")
        is_single_space = np.zeros(len(is_space) + 1, bool)
        is_single_space[1:-2] = is_space[1:-1] & ~is_space[:-2] & ~is_space[2:]
        return self._memory.encode(texts, is_single_space, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return split_bytes(*self._encode_whole(words))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unprefixed = pa.record_batch(
            {"text": pc.utf8_slice_codeunits(texts.cast(pa.string()), 1)}
        )
        id_chunks = [np.empty(0, np.uint32)]
        token_counts = []
        for batch in split_batches_by_size([unprefixed], limit=BYTES_PER_CALL):
            ids = self.processor.encode(batch["text"].to_pylist(), num_threads=1)
            id_chunks.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            token_counts += map(len, ids)
        return np.concatenate(id_chunks), sizes_to_offsets(token_counts)

    def _bytes_of(self, token_id: int, piece: str) -> bytes:
        if self.processor.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(SPACE_MARK, " ").encode()


def load_vocabulary(file_name: str, content: bytes) -> Vocabulary:
    """Load a .json file as a byte-level ``tokenizers`` model, and any other as SentencePiece."""
    return (
        ByteLevelVocabulary(content)
        if file_name.endswith(".json")
        else SentencePieceVocabulary(content)
    )
