"""Score text quality with an additive model over language-agnostic features."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.llm.additive import AdditiveModel, BoostingConfig, fit_additive
from nightload.llm.arrays import (
    Words,
    split_batches_by_size,
    byte_lengths,
    combine_hashes,
    hash_values,
    concat_bytes,
    sizes_to_offsets,
    run_offsets,
)
from nightload.llm.corpus import text_or_empty

# The fraction of a text's bytes in each class is used as a feature.
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": b".!?",
    "other_marks": b",;:'\"()-",
    "symbols": rb"#$%&*+/<=>@[\]^_`{|}~",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "distinct_word_pairs",
    "commonest_word_pair",
    "distinct_lines",
    "commonest_line",
)
SHORT_WORD_BYTES = 3


def fit_quality(
    examples: DataFrame, settings: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model on the bounded sample from ``training_examples``, where label 1 is a good text.

    Features are extracted on the executors, so the texts are never collected to the driver.
    """

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            features = dict(zip(FEATURES, text_features(batch["text"]).T))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"], **features}
            )

    schema = ", ".join(
        ["doc_id BIGINT, label INT", *(f"{name} DOUBLE" for name in FEATURES)]
    )
    sample = examples.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_additive(features, sample["label"].to_numpy(), settings)


def quality_score(model: AdditiveModel, text_column: str = "text") -> Column:
    """Return the probability, from 0 to 1, that each row's full text is high quality.

    Rows are scored independently, so there is no shuffle and duplicate rows get identical scores.
    A null text is treated as empty, with all features equal to 0. Other columns are ignored
    regardless of their names, and empty input is supported.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})])
        scores = [
            model.probabilities(text_features(batch["text"])) for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score(text_or_empty(text_column))


def drop_low_quality(
    rows: DataFrame, model: AdditiveModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``."""
    return rows.filter(quality_score(model, text_column) >= threshold)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    n_docs, sizes = len(texts), byte_lengths(texts)
    text_bytes = np.split(concat_bytes(texts), sizes_to_offsets(sizes)[1:-1])
    histograms = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    byte_ratios = [
        histograms[:, list(byte_class)].sum(axis=1) / sizes.clip(1)
        for byte_class in BYTE_CLASSES.values()
    ]

    words = Words.of(texts)
    doc_indices = words.owners
    word_lengths = byte_lengths(words.values)
    word_hashes = hash_values(words.values)
    word_means = [
        np.bincount(doc_indices, metric, n_docs) / words.counts.clip(1)
        for metric in (word_lengths, word_lengths <= SHORT_WORD_BYTES)
    ]
    is_same_doc = doc_indices[:-1] == doc_indices[1:]
    bigram_hashes = combine_hashes(word_hashes[:-1], word_hashes[1:])[is_same_doc]

    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_doc.flatten())
    is_non_empty = byte_lengths(lines) > 0
    line_doc_indices = np.repeat(np.arange(n_docs), pc.list_value_length(lines_by_doc))
    return np.column_stack(
        [
            *byte_ratios,
            np.log1p(words.counts),
            *word_means,
            *_diversity_ratios(doc_indices, word_hashes, n_docs),
            *_diversity_ratios(doc_indices[1:][is_same_doc], bigram_hashes, n_docs),
            *_diversity_ratios(
                line_doc_indices[is_non_empty], hash_values(lines)[is_non_empty], n_docs
            ),
        ]
    )


def _diversity_ratios(
    doc_indices: np.ndarray, hashes: np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fractions of distinct items and of repeats of its most frequent item."""
    keys = np.sort((doc_indices << 32) | hashes.astype(np.uint32))
    offsets = run_offsets(keys)
    run_doc_indices = keys[offsets[:-1]] >> 32
    max_repeats = np.zeros(n_docs, np.int64)
    np.maximum.at(max_repeats, run_doc_indices, np.diff(offsets) - 1)
    item_counts = np.bincount(doc_indices, minlength=n_docs).clip(1)
    return (
        np.bincount(run_doc_indices, minlength=n_docs) / item_counts,
        max_repeats / item_counts,
    )
