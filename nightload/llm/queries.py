"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Results contain
counts and digests instead of texts and tokens, which keeps them small and comparable across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.llm.additive import AdditiveModel
from nightload.llm.alignment import count_links
from nightload.llm.corpus import collapse_whitespace
from nightload.llm.embeddings import embedding_duplicates
from nightload.llm.exact import exact_duplicates
from nightload.llm.labels import is_held_out, training_examples
from nightload.llm.language_model import score_texts
from nightload.llm.lines import remove_repeated_lines
from nightload.llm.mixing import cycled_weights, plan_mix
from nightload.llm.near_duplicates import near_duplicates
from nightload.llm.packing import pack
from nightload.llm.page_labels import label_pages
from nightload.llm.periodic import longest_run, periodic_runs
from nightload.llm.quality import fit_quality, quality_score
from nightload.llm.substrings import remove_repeated_passages
from nightload.llm.toxicity import fit_toxicity, toxicity
from nightload.llm.urls import ALLOW, BLOCK, Rule, classify_urls

MIN_QUALITY, TOXIC_FROM = 0.3, 0.5
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Return the URI of a file in ``$TOKENIZER_DIR`` on the machine that submits the job."""
    return f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train a quality classifier on ``docs`` using the labels in ``data_dir``."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality(training_examples(docs, labels, "quality"))


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size, with at most two epochs per source."""
    return plan_mix(docs, cycled_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS)


def standard_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 1024-token sequences and return one row per piece.

    Uses the byte-level vocabulary in ``$TOKENIZER_DIR``.
    """
    return pack(docs, tokenizer_file(BYTE_VOCABULARY)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy_no",
        "ids",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word passages found in an earlier document."""
    n_removed = F.expr(
        "aggregate(removed, 0L, (words, span) -> words + span.end - span.start)"
    )
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), 13
    ).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        _normalized_text_digest(F.col("text")).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(training_examples(docs, labels, "toxic"))
    return _predictions(docs, toxicity(model)["score"], TOXIC_FROM)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to a mix with source weights cycling 3, 1, 2."""
    plan = standard_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen lines."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs, min_lines=1, window=3).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed)) AS n_removed",
        "sha2(text, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 1024-token sequences."""
    return standard_pieces(read_table(spark, data_dir, "documents")).drop(
        "copy_no", "ids"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the purity of its path template.

    A page counts against its template if a rule blocks it or the quality classifier rejects it.
    """
    model = quality_model(read_table(spark, data_dir, "documents"), data_dir)
    pages = label_pages(read_table(spark, data_dir, "pages"), model, MIN_QUALITY)
    return classify_urls(pages, URL_RULES, F.col("is_bad"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    return _predictions(docs, quality_score(quality_model(docs, data_dir)), MIN_QUALITY)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and duplicate group at a cosine similarity threshold of 0.9."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"), 0.9)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the corpus.

    ``base_score`` is the unigram baseline, for comparison.
    """
    train_filter = F.expr("crc32(string(doc_id)) % 7 <> 2")
    return score_texts(
        read_table(spark, data_dir, "documents"), train_filter, order=3
    ).selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Summarize each document's periodic runs of at least 12 words.

    Reports the run count, the longest run, and digests of the runs and the collapsed text.
    ``exponent_milli`` is the longest run's length divided by its period, in thousandths.
    """
    runs_df = docs.select("doc_id", periodic_runs(12).alias("found")).select(
        "doc_id", "found.*"
    )
    longest = longest_run(F.col("runs"))
    start, length, period = (
        longest[n].cast("bigint") for n in ("start", "length", "period")
    )
    lines_sql = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return runs_df.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2(F.array_join(F.expr(lines_sql), ""), 256).alias("runs_sha256"),
        _normalized_text_digest(F.col("text")).alias("collapsed_sha256"),
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the alignment between each document's byte-level and SentencePiece tokens."""
    tokenizer_paths = map(tokenizer_file, (BYTE_VOCABULARY, PIECE_VOCABULARY))
    counts = count_links(read_table(spark, data_dir, "documents"), *tokenizer_paths)
    return counts.documents.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _normalized_text_digest(text: Column) -> Column:
    return F.sha2(F.trim(collapse_whitespace(text)), 256)


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
