"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns, including extra columns with any name. Every
stage processes texts of any length without truncation, and returns empty output for empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.llm.exact import drop_exact_duplicates
from nightload.llm.mixing import apply_mix
from nightload.llm.near_duplicates import drop_near_duplicates
from nightload.llm.quality import drop_low_quality
from nightload.llm.queries import (
    MIN_QUALITY,
    quality_model,
    read_table,
    standard_mix,
    standard_pieces,
)
from nightload.llm.steps import CheckpointManager
from nightload.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Scores depend only on the text (null is treated as empty), so duplicates get the same result.
    Rows scoring exactly the threshold are kept. If there are no usable labels, all rows are kept.
    """
    return drop_low_quality(docs, quality_model(docs, sf_dir), MIN_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping the smallest id for each distinct text.

    Null and empty texts are treated as equal. Rows with a null id are dropped. If several rows
    share an id, only the one whose text sorts last is considered.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster of similar texts.

    Texts that are null or contain no words never match, so they are kept. Null and duplicate ids
    are handled as in ``drop_copies``.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Repeated rows keep their id.

    A null source is treated as a separate source. Texts that are null or contain no words are never
    sampled. Null and duplicate ids are handled as in ``drop_copies``.
    """
    mixed_df = apply_mix(docs, standard_mix(docs))
    # Recompute n_chars, since each source's last document is truncated to fit its budget.
    return mixed_df.withColumns(
        {
            name: F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 1024-token sequence.

    A null or empty text produces only the EOS token. Rows with a null id are dropped. Rows that
    share an id are all packed, each with a distinct ``copy_no``.
    """
    return standard_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with CheckpointManager(spark) as checkpoints:
        for _, stage in upstream_stages:
            docs = checkpoints.save(stage(spark, docs, sf_dir))
        return CheckpointManager(spark).save(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
