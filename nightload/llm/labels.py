"""Select labelled documents for training a classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.llm.corpus import quote_identifier, text_or_empty
from nightload.llm.steps import CheckpointManager

MAX_EXAMPLES = 50_000
FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% of ids held out for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def training_examples(
    rows: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` non-holdout documents.

    The labelled ids with the smallest hashes are selected, so the sample is deterministic. The
    limit allows broadcasting the ids, which avoids shuffling the corpus. Labels other than 0 and 1
    are ignored. Each id yields one example, using its greatest text and label.
    """
    doc_id = F.col(quote_identifier(id_column)).cast("bigint")
    label = F.col(quote_identifier(label_column)).cast("int")
    texts = rows.select(
        doc_id.alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    sampled_labels = (
        labels.select(doc_id.alias("doc_id"), label.alias("label"))
        .filter(F.col("label").isin(0, 1) & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = texts.join(
        F.broadcast(CheckpointManager(rows.sparkSession).save(sampled_labels)), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
