"""Score the likelihood of each text under an n-gram model of the corpus.

Junk and garbled text get a high perplexity, and boilerplate a very low one. The model uses
Jelinek-Mercer (1980) smoothing: each history reserves some probability, its *backoff mass*, for the
next lower order, down to unigrams with add-one smoothing. Histories of similar frequency share a
backoff mass. It is fitted by leave-one-out estimation: how often a training token's n-gram would be
unseen if that token were held out.

No n-gram is pruned, and the full model is never materialized on one machine. Each block of texts
uses corpus-wide counts to build the part of the backoff automaton that its own n-grams can reach.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.llm.backoff import BackoffAutomaton
from nightload.llm.corpus import quote_identifier, text_or_empty
from nightload.llm.ngrams import START, Block, CountedCorpus, count_ngrams
from nightload.llm.steps import CheckpointManager

# Histories are bucketed by the bit length of their count.
NUM_COUNT_CLASSES = 65
SCORE_SCHEMA = """doc_id BIGINT, trained BOOLEAN, n_tokens BIGINT, n_known BIGINT, unigram_score DOUBLE,
            score DOUBLE"""


def score_texts(
    rows: DataFrame,
    train_filter: Column | bool = True,
    order: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train a model on the rows matching ``train_filter`` and use it to score all rows.

    To score one corpus against another, union them and train on the trusted one. Texts are split
    on ASCII whitespace, with A to Z lowercased and an end token appended. All out-of-vocabulary
    words are treated as one token. N-grams are identified by 64-bit hashes.

    Every row is scored on its full text and, if it is a training row, counted, including
    duplicates and rows with a null id. A null or empty text has only the end token. A null
    ``train_filter`` is treated as false, and with no training data every score is 0. Other columns
    are ignored regardless of name, and empty input returns no rows.

    Returns:
        One row per input row: ``doc_id``, whether the model was ``trained`` on it, ``n_tokens``,
        ``n_known`` (in-vocabulary tokens), the model's ``train_tokens``, the log10 probability
        under the unigram (``unigram_score``) and n-gram (``score``) models, and ``perplexity``.
        Scores for training texts are optimistic because the model includes their n-grams.
    """
    if order < 1:
        raise ValueError("an n-gram has at least one token")
    texts = rows.select(
        F.col(quote_identifier(id_column)).cast("bigint").alias("doc_id"),
        F.lit(train_filter).eqNullSafe(True).alias("trains"),
        text_or_empty(text_column).alias("text"),
    )
    with CheckpointManager(rows.sparkSession) as checkpoints:
        corpus = count_ngrams(texts, order, checkpoints)
        backoff_mass = _fit_backoff_mass(corpus, order, checkpoints)
        score_batches = partial(
            _score,
            reserves=backoff_mass,
            mass=corpus.tokens + corpus.distinct_tokens + 1,
        )
        scores = CheckpointManager(rows.sparkSession).save(
            corpus.blocks.mapInArrow(score_batches, SCORE_SCHEMA)
        )
    return scores.selectExpr(
        "*",
        f"{corpus.tokens}L AS train_tokens",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _count_class(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def _fit_backoff_mass(
    corpus: CountedCorpus, order: int, checkpoints: CheckpointManager
) -> np.ndarray:
    """Estimate the backoff mass per history length and count class, collecting one row for each."""
    counts = corpus.blocks.mapInArrow(
        _leave_one_out_counts, "level INT, class INT, tried BIGINT, new BIGINT"
    )
    unseen_rates = counts.groupBy("level", "class").agg(
        F.expr("(sum(new) + 1) / (sum(tried) + 2) share")
    )
    backoff_mass = np.full((order - 1, NUM_COUNT_CLASSES), 1 / 2)
    for level, count_class, rate in checkpoints.save(unseen_rates).collect():
        backoff_mass[level, count_class] = rate
    # An unseen history backs off entirely to the lower order.
    backoff_mass[:, 0] = 1
    return backoff_mass


def _leave_one_out_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count training tokens and singleton n-grams per history length and count class."""
    for block in Block.each(batches):
        levels, totals = block.counted_grams()
        for level, ngrams in enumerate(levels[1:]):
            occurrences = block.uses(ngrams) * (ngrams.token != START)
            classes = _count_class(totals[level] - 1)[ngrams.history]
            token_counts, singleton_counts = (
                np.bincount(classes, weights, NUM_COUNT_CLASSES).astype(np.int64)
                for weights in (occurrences, occurrences * (totals[level + 1] == 1))
            )
            keys = np.full(NUM_COUNT_CLASSES, level, np.int32), np.arange(
                NUM_COUNT_CLASSES, dtype=np.int32
            )
            yield pa.record_batch(
                [*keys, token_counts, singleton_counts],
                ["level", "class", "tried", "new"],
            )


def _score(
    batches: Iterable[pa.RecordBatch], reserves: np.ndarray, mass: int
) -> Iterator[pa.RecordBatch]:
    for block in Block.each(batches):
        levels, totals = block.counted_grams()
        backoff_weights = [
            class_mass[_count_class(counts)]
            for class_mass, counts in zip(reserves, totals)
        ]
        probs = [(totals[0] + 1) / mass]
        for level, ngrams in enumerate(levels[1:]):
            backoff = backoff_weights[level][ngrams.history]
            mle_prob = totals[level + 1] / totals[level].clip(1)[ngrams.history]
            probs.append(
                (mle_prob > 0)
                * ((1 - backoff) * mle_prob + backoff * probs[-1][ngrams.suffix])
            )
        log_probs = BackoffAutomaton.build(levels, probs, backoff_weights).traverse(
            block.tokens
        )

        is_scored = block.tokens != START
        per_token = {
            "n_known": (is_scored & (totals[0] > 0)[block.tokens]).astype(np.int64),
            "unigram_score": np.where(is_scored, np.log10(probs[0])[block.tokens], 0),
            "score": log_probs,
        }
        yield pa.record_batch(
            {
                "doc_id": pa.array(block.row["doc_ids"], pa.int64()),
                "trained": block.row["trains"],
                "n_tokens": block.sizes - 1,
                **{
                    name: np.add.reduceat(values, block.origins)
                    for name, values in per_token.items()
                },
            }
        )
