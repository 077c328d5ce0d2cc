"""Test dataset mixing against hand-computed word budgets."""

from collections import Counter

from nightload.llm.mixing import apply_mix, cycled_weights, plan_mix
from nightload.llm.prefix_sums import with_prefix_sum
from nightload.llm.steps import CheckpointManager
from tests.llm.support import collect_by_id, make_corpus, split_words
from tests.support import assert_rows, make_df

COLUMNS = "doc_id BIGINT, text STRING, source STRING"
# The sources contain 100, 700, 200 and 0 words, with weights 3, 1, 2 and 3 respectively.
ROWS = [
    *((i, "a b\tc  d\ne", "B") for i in range(20)),
    *((100 + i, " a b c d e f g ", "a") for i in range(100)),
    *[(300, "w " * 200, "é"), (301, "", "é"), (302, None, None)],
    *[(0, "a b\tc  d\ne", "B"), (None, "no id", "B")],
]


def test_redistributes_excess_from_capped_sources_and_meets_budgets_exactly(spark):
    df = make_corpus(spark, *ROWS, columns=COLUMNS)
    weights = cycled_weights(df, (3, 1, 2))
    assert_rows(weights, ("B", 3), ("a", 1), ("é", 2), (None, 3))

    plan = plan_mix(df, weights, share=1.5, max_epochs=2)
    assert_rows(
        plan.groupBy("source", "source_size", "target").sum("taken"),
        *[
            ("B", 100, 200, 200),
            ("a", 700, 900, 900),
            ("é", 200, 400, 400),
            (None, 0, 0, 0),
        ],
    )
    allocations = collect_by_id(plan, "taken")
    assert Counter(allocations[100 + i] for i in range(100)) == {
        (14,): 28,
        (11,): 1,
        (7,): 71,
    }
    assert (
        collect_by_id(plan_mix(df.repartition(7), weights, 1.5, 2), "taken")
        == allocations
    )
    assert collect_by_id(plan_mix(df, weights, 1.5, 2, seed=1), "taken") != allocations

    mixed_df = apply_mix(df, plan)
    assert mixed_df.columns == df.columns
    word_counts = Counter(
        row.doc_id for row in mixed_df.collect() for _ in split_words(row.text)
    )
    assert word_counts == {
        doc_id: count for doc_id, (count,) in allocations.items() if count
    }


def test_truncates_text_to_budget_and_excludes_unweighted_sources(spark):
    df = make_corpus(
        spark, (1, "a\n" * 60_000, None), (2, "b " * 40_000, "x"), columns=COLUMNS
    )
    plan = plan_mix(
        df, make_df(spark, "source STRING, weight DOUBLE", (None, 1.0)), share=0.5
    )
    assert collect_by_id(apply_mix(df, plan), "text") == {1: ("\n".join("a" * 50_000),)}


def test_empty_input_returns_no_rows(spark):
    df = make_corpus(spark, columns=COLUMNS)
    assert apply_mix(df, plan_mix(df, cycled_weights(df, [1]))).collect() == []


def test_prefix_sums_carry_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1000).selectExpr(
        "id", "if(id < 900, NULL, 1) AS kind", "2L AS value"
    )
    prefix_sums = collect_by_id(
        with_prefix_sum(df, ["kind"], ["id"], "value", CheckpointManager(spark)),
        "before",
    )
    assert prefix_sums == {i: (2 * (i % 900),) for i in range(1000)}
