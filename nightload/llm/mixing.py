"""Mix sources according to target weights, using only DataFrame operations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.llm.corpus import (
    NOT_SPACE,
    SPACE,
    deduplicate_by_id,
    quote_identifier,
    word_count,
)
from nightload.llm.prefix_sums import with_prefix_sum
from nightload.llm.steps import CheckpointManager
from nightload.operators.joins import null_safe_join
from nightload.operators.ordered import assign_consecutive_ids


def cycled_weights(
    rows: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, in code point order with nulls last."""
    sources = rows.select(
        F.col(quote_identifier(source_column)).alias("source")
    ).distinct()
    ranked = assign_consecutive_ids(
        sources, [F.asc_nulls_last("source")], "rank", start=0
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked.select("source", weights[F.col("rank") % len(cycle)].alias("weight"))


def plan_mix(
    rows: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    count_tokens: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """Compute how many tokens each document contributes to a mix with the given source weights.

    The token budget, ``share`` times the corpus size, is split across sources by weight. Each
    source is capped at ``max_epochs`` times its own size, and any shortfall is redistributed among
    the others. A source is repeated for as many full epochs as fit its target. The remainder is
    sampled in order of hashed document id, and the last document is truncated to meet the target
    to the nearest word. The plan is deterministic for a given seed, regardless of partitioning.

    A null source is treated like any other, and a source without a positive weight contributes
    nothing. Null and empty texts have size 0. Rows with a null id are dropped, and duplicate ids
    resolve to the greatest text and source. Other columns are ignored regardless of name, and
    empty input returns an empty plan.

    Args:
        weights: A ``weight`` per ``source``. Multiple rows for a source are summed.
        count_tokens: Returns the number of tokens in a text. Defaults to the word count.

    Returns:
        One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
        ``target``, and the number of tokens ``taken``, including repeats.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs can't be negative")
    checkpoints = CheckpointManager(rows.sparkSession)
    row = F.col("row")
    doc_sizes = checkpoints.save(
        deduplicate_by_id(rows, id_column, text_column, source_column).select(
            F.col("id").alias("doc_id"),
            row[source_column].alias("source"),
            F.coalesce(count_tokens(row[text_column]), F.lit(0))
            .cast("bigint")
            .alias("size"),
            F.xxhash64("id", F.lit(seed)).alias("draw"),
        )
    )
    sources = null_safe_join(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    ).withColumns(
        {
            "weight": F.expr("coalesce(double(weight), 0D)"),
            "most": F.col("source_size") * float(max_epochs),
        }
    )
    targets = _allocate_token_budget(checkpoints.save(sources), share).withColumn(
        "budget", F.expr("least(bigint(round(target)), floor(most))")
    )
    doc_offsets = with_prefix_sum(
        doc_sizes, ["source"], ["draw", "doc_id"], "size", checkpoints
    )
    return null_safe_join(doc_offsets, targets, ["source"], "inner").selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        """if(size = 0, 0L, (budget div source_size) * size
                            + least(greatest(budget % source_size - before, 0L), size)) AS taken""",
    )


def apply_mix(
    rows: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build the mixed dataset from a plan sized in words, with the same columns as ``rows``.

    A document is emitted once per full copy, under the same id, plus a truncated copy if the
    budget ends partway through it. Texts with no words are excluded.
    """
    selected_docs = plan.filter("taken > 0").selectExpr("doc_id AS id", "size", "taken")
    copies = (
        deduplicate_by_id(rows, id_column, text_column, source_column)
        .join(selected_docs, "id")
        .withColumn("words", F.explode(F.expr("sequence(taken, 1L, -size)")))
    )
    text = F.col("row")[text_column]
    word_limit = F.col("words").cast("int")
    spaced_words = F.split(text, F.lit(f"(?<={NOT_SPACE})(?={SPACE})"), word_limit + 1)
    truncated_text = F.array_join(F.slice(spaced_words, 1, word_limit), "")
    text = F.when(F.expr("words < size"), truncated_text).otherwise(text)
    output_row = F.col("row").withField(quote_identifier(text_column), text)
    return copies.select(output_row.alias("row")).select("row.*")


def _allocate_token_budget(sources: DataFrame, share: float) -> DataFrame:
    """Allocate by water-filling: raise tokens per unit weight until the budget is met.

    Each iteration collects one row of totals. Another is needed only if more sources hit their cap.
    """
    tokens_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("most") < F.col("weight") * tokens_per_weight
        corpus_size, num_capped, capped_tokens, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("most")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least("most", F.col("weight") * tokens_per_weight)
            )
        tokens_per_weight = max(
            tokens_per_weight, (share * corpus_size - capped_tokens) / uncapped_weight
        )
        prev_num_capped = num_capped
