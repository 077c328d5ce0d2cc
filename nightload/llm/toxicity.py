"""Score text toxicity by matching clauses against a grammar of insults and threats.

Three things are learned from labels: additional insult words in any language, the weight of each
grammar rule, and the coefficients that map total match weight to a toxicity score.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightload.llm.abuse_grammar import (
    ENGLISH,
    RULE_PRIMES,
    Role,
    Weights,
    build_abuse_grammar,
)
from nightload.llm.additive import sigmoid
from nightload.llm.arrays import Words, split_batches_by_size, run_offsets
from nightload.llm.corpus import text_or_empty
from nightload.llm.grammar_fit import (
    TRACE_SCHEMA,
    Traces,
    fit_weights,
    log_odds_features,
)
from nightload.llm.steps import CheckpointManager
from nightload.llm.transducers import Transducer

# Any character other than a letter, digit, apostrophe or whitespace is a separate token.
PUNCTUATION_PATTERN = r"([^\pL\pM\pN\s'])"
# Minimum count and fraction of toxic examples, among those containing a candidate insult.
MIN_TOXIC_EXAMPLES, MIN_TOXIC_SHARE = 3, 0.6
# Minimum mean attribution over those toxic examples for a candidate to be accepted.
MIN_ATTRIBUTION = 0.05
BLAME_ROUNDS, NEWTON_STEPS = 3, 50
# Default log-odds coefficients: intercept, log of match weight, root of match weight per token.
PRIOR = (-3.0, 5.0, 0.0)
RESULT_SCHEMA = "score DOUBLE, matched_clauses INT, worst_clause STRING"
# The grammar weight of a match and the lexicon weight of its last word.
Match = tuple[float, float]


@dataclass(frozen=True)
class ToxicityModel:
    """An abuse grammar and its lexicon. The defaults handle plain English without training.

    Attributes:
        words: Space-separated words for each role.
        insults: Additional insults, each with a weight of at most 1.
        coefficients: Map a text's match features to log odds; see ``PRIOR``.
        weights: The multiplier that each grammar rule applies to a match.
    """

    words: Mapping[Role, str] = field(default_factory=ENGLISH.copy)
    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = PRIOR
    weights: Weights = Weights()
    grammar: Transducer = field(init=False, repr=False)

    def __post_init__(self):
        object.__setattr__(self, "grammar", build_abuse_grammar(self.weights))

    def matches(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[list[tuple[float, str]]]]:
        """Return each text's log-odds features and its matched clauses with their weights."""
        tokens = tokenise(texts)
        clauses = [[] for _ in range(len(texts))]
        for text_idx, words, matches in self.matched_clauses(tokens):
            clauses[text_idx].append(
                (sum(map(prod, matches)), " ".join(words.to_pylist()))
            )
        totals = np.array(
            [sum(weight for weight, _ in matches) for matches in clauses], float
        )
        return log_odds_features(totals, tokens.counts), clauses

    def matched_clauses(
        self, tokens: Words
    ) -> Iterator[tuple[int, pa.Array, list[Match]]]:
        """Yield the text index, tokens and matches of each matched clause."""
        roles, weights = self._look_up(tokens.values)
        text_offsets = tokens.offsets
        line_offsets = np.union1d(
            text_offsets, np.flatnonzero(roles == Role.LINE_END) + 1
        )
        # Every transducer resets at a line end, so lines without abusive words can be skipped.
        abuse_positions = np.flatnonzero(
            (roles == Role.INSULT) | (roles == Role.VIOLENCE)
        )
        for line_idx in np.unique(
            np.searchsorted(line_offsets, abuse_positions, "right") - 1
        ):
            span = slice(line_offsets[line_idx], line_offsets[line_idx + 1])
            text_idx = np.searchsorted(text_offsets, span.start, "right") - 1
            for words, matches in self._clauses(
                tokens.values[span], roles[span], weights[span]
            ):
                yield text_idx, words, matches

    def _clauses(
        self, tokens: pa.Array, roles: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[pa.Array, list[Match]]]:
        start, matches = 0, []
        for pos, (role, weight) in enumerate(
            self.grammar.run([*roles.tolist(), Role.LINE_END])
        ):
            if role == Role.MATCH and weight * weights[pos]:
                matches.append((weight, weights[pos]))
            elif role in (Role.CLAUSE_END, Role.LINE_END):
                if matches:
                    yield tokens[start:pos], matches
                start, matches = pos + 1, []

    def _look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lexicon = {word: (Role.INSULT, weight) for word, weight in self.insults.items()}
        lexicon |= {
            word: (role, 1.0)
            for role, words in self.words.items()
            for word in words.split()
        }
        roles, weights = zip(*lexicon.values(), (Role.WORD, 1.0))
        nullable_indices = pc.index_in(tokens, pa.array(lexicon, tokens.type))
        indices = nullable_indices.fill_null(len(lexicon)).to_numpy()
        return np.array(roles, np.int8)[indices], np.array(weights)[indices]


def tokenise(texts: pa.Array) -> Words:
    """Split texts into lowercase words and punctuation, replacing line breaks with pilcrows."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "’", "'"), "\n", "¶"
    )
    return Words.of(
        pc.replace_substring_regex(normalized, PUNCTUATION_PATTERN, r" \1 ")
    )


def toxicity(model: ToxicityModel, text_column: str = "text") -> Column:
    """Return a struct of ``score`` (0 to 1), the ``matched_clauses`` count and ``worst_clause``.

    Each row is scored independently on its full text, so there is no shuffle and duplicate rows get
    the same score. Null or empty text has no matches, so it gets the lowest score and a null
    ``worst_clause``. Ties for the worst clause go to the last in code point order. Other columns
    are ignored regardless of name, and empty input is supported.
    """

    @F.arrow_udf(RESULT_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        scores, clauses = [], []
        for batch in split_batches_by_size([pa.record_batch({"text": texts})]):
            features, batch_clauses = model.matches(batch["text"])
            scores += sigmoid(features @ model.coefficients).tolist()
            clauses += batch_clauses
        result = {
            "score": pa.array(scores, pa.float64()),
            "matched_clauses": pa.array(map(len, clauses), pa.int32()),
            "worst_clause": pa.array(
                [max(c)[1] if c else None for c in clauses], pa.string()
            ),
        }
        return pa.record_batch(result).to_struct_array()

    return score_texts(text_or_empty(text_column))


def fit_toxicity(
    examples: DataFrame, initial_model: ToxicityModel | None = None
) -> ToxicityModel:
    """Fit a model on the bounded sample from ``training_examples``, where label 1 means toxic.

    With no examples, the result is equivalent to ``initial_model``.
    """
    with CheckpointManager(examples.sparkSession) as checkpoints:
        examples = checkpoints.save(examples)
        model = initial_model or ToxicityModel()
        model = replace(
            model, insults={**model.insults, **_learn_insults(examples, checkpoints)}
        )
        traces = trace_examples(examples, model)
    weights, coefficients = fit_weights(traces, model.weights, model.coefficients)
    return replace(model, weights=weights, coefficients=coefficients)


def _learn_insults(
    examples: DataFrame, checkpoints: CheckpointManager
) -> dict[str, float]:
    """Return words that occur mostly in toxic examples, weighted by their toxic fraction.

    Each accounts for at least a fifth of an example's attribution, so the result has at most five
    words per example.
    """
    candidates = checkpoints.save(
        examples.mapInArrow(_count_words, "word STRING, toxic BIGINT, seen BIGINT")
        .groupBy("word")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.expr("sum(toxic) / (sum(seen) + 1) AS share"),
        )
        .filter(f"toxic >= {MIN_TOXIC_EXAMPLES} AND share >= {MIN_TOXIC_SHARE}")
    )
    words = examples.filter("label = 1").mapInArrow(
        _list_words, "doc_id BIGINT, word STRING"
    )
    occurrences = checkpoints.save(words.join(candidates, "word", "left_semi"))
    insults = candidates.join(
        _compute_attribution(occurrences, checkpoints), "word"
    ).filter(f"round(blame, 9) >= {MIN_ATTRIBUTION}")
    return dict(sorted(insults.select("word", "share").collect()))


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the text and word indices of each distinct (text, word) pair."""
    tokens = tokenise(texts)
    encoded = tokens.values.dictionary_encode()
    packed_pairs = np.sort((tokens.owners << 32) | encoded.indices.to_numpy())
    return encoded.dictionary, *np.divmod(
        packed_pairs[run_offsets(packed_pairs)[:-1]], 1 << 32
    )


def _list_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        vocab, text_indices, word_ids = _distinct_words(batch["text"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(text_indices), "word": vocab.take(word_ids)}
        )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per batch, over toxic examples and over all examples."""
    for batch in split_batches_by_size(batches):
        vocab, text_indices, word_ids = _distinct_words(batch["text"])
        toxic_word_ids = word_ids[batch["label"].to_numpy()[text_indices] == 1]
        toxic, total = (
            np.bincount(ids, minlength=len(vocab)) for ids in (toxic_word_ids, word_ids)
        )
        yield pa.record_batch({"word": vocab, "toxic": toxic, "seen": total})


def _compute_attribution(
    occurrences: DataFrame, checkpoints: CheckpointManager
) -> DataFrame:
    """Compute each candidate word's mean attribution (``blame``) over its toxic examples.

    Each example splits its attribution among its candidates. All rare words in a heavily duplicated
    toxic text are candidates, but iterating shifts their attribution to words that also explain
    other toxic texts.
    """
    share = F.col("blame") / F.sum("blame").over(Window.partitionBy("doc_id"))
    weighted = occurrences.withColumn("blame", F.lit(1.0))
    for _ in range(BLAME_ROUNDS):
        shares = weighted.select("word", share.alias("share")).groupBy("word")
        attribution = checkpoints.save(
            shares.agg(F.expr("sum(share) / (count(*) + 1) AS blame"))
        )
        weighted = occurrences.join(attribution, "word")
    return attribution


def trace_examples(examples: DataFrame, model: ToxicityModel) -> Traces:
    """Run the grammar once over the bounded sample and collect the rules applied in each match."""
    tracing_model = replace(model, weights=RULE_PRIMES)

    def trace_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            tokens, matches_by_text = tokenise(batch["text"]), [
                [] for _ in range(len(batch))
            ]
            for text_idx, _, matches in tracing_model.matched_clauses(tokens):
                matches_by_text[text_idx] += matches
            rules = [
                [int(product) for product, _ in matches] for matches in matches_by_text
            ]
            strengths = [
                [strength for _, strength in matches] for matches in matches_by_text
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "label": batch["label"],
                    "tokens": pa.array(tokens.counts, pa.int64()),
                    "rules": pa.array(rules, pa.list_(pa.int64())),
                    "strengths": pa.array(strengths, pa.list_(pa.float64())),
                }
            )

    return Traces.of(
        examples.mapInArrow(trace_batches, TRACE_SCHEMA).toArrow().sort_by("doc_id")
    )
