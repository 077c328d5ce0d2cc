"""Exact deduplication using only DataFrame operations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.llm.corpus import (
    documents,
    deduplicate_by_id,
    collapse_whitespace,
    select_texts,
    exclude_documents,
)
from nightload.llm.steps import CheckpointManager


def hash_128(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 digest."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def exact_duplicates(
    rows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace.

    Documents are first grouped by ``content_hash``, which avoids shuffling text. Texts that share
    a hash are then compared byte for byte, so a hash collision can't merge different texts.

    Null and empty texts are treated as equal. Rows with a null id are dropped, and duplicate ids
    resolve to the greatest text. Other columns are ignored regardless of name, and empty input
    returns no rows.

    Returns:
        One row per document: ``doc_id``, ``keep_id`` (smallest id with the same text),
        ``group_size``, ``kept``, and ``text_sha256`` for matching the text in later crawls.
    """
    return _find_duplicate_groups(documents(rows, id_column, text_column), content_hash)


def drop_exact_duplicates(
    rows: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all their original columns."""
    keyed_rows = deduplicate_by_id(rows, id_column, text_column)
    return exclude_documents(
        keyed_rows,
        _find_duplicate_groups(select_texts(keyed_rows, text_column), hash_128).filter(
            "NOT kept"
        ),
    )


def _find_duplicate_groups(
    texts: DataFrame, content_hash: Callable[[Column], Column]
) -> DataFrame:
    result_checkpoints = CheckpointManager(texts.sparkSession)
    normalized_text = collapse_whitespace(F.col("text"))
    hashed = result_checkpoints.save(
        texts.select("doc_id", normalized_text.alias("text")).select(
            "doc_id",
            content_hash(F.col("text")).alias("hash"),
            F.sha2("text", 256).alias("text_sha256"),
        )
    )
    with CheckpointManager(texts.sparkSession) as checkpoints:
        duplicate_hashes = checkpoints.save(
            hashed.groupBy("hash").count().filter("count > 1").select("hash")
        )
        candidates = hashed.join(duplicate_hashes, "hash").join(texts, "doc_id")
        candidates = checkpoints.save(
            candidates.select("doc_id", "hash", normalized_text.alias("text"))
        )
        groups = candidates.groupBy("hash", "text").agg(
            F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        group_members = candidates.join(checkpoints.save(groups), ["hash", "text"])
        group_members = result_checkpoints.save(
            group_members.select("doc_id", "keep_id", "group_size")
        )
    return hashed.join(group_members, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "text_sha256",
    )
