"""Tests for the built-in corpus queries and the pipeline on the test datasets."""

import duckdb
import pytest

import corpus_pipeline
from nightload.llm import queries, queries_sql
from nightload.llm.queries import read_table
from tests.llm.support import collect_by_id, make_corpus
from tests.support import assert_rows, data_folder, make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING, n_chars BIGINT"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries_sql.REMOVE_REPEATED_PASSAGES_SQL),
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS_SQL),
    ],
    ids=["passages", "copies"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        connection.register(
            "documents", read_table(spark, data_dir, "documents").toArrow()
        )
        assert_rows(query(spark, data_dir), *connection.execute(sql).fetchall())


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.92),
    ],
    ids=["quality", "toxicity"],
)
def test_holdout_accuracy_meets_threshold(spark, data_dir, query, label, least):
    labels_df = read_table(spark, data_dir, "labels")
    eval_df = query(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    assert eval_df.selectExpr(f"avg(int(predicted = {label}))").first()[0] >= least


def test_toxicity_holdout_recall_and_precision_meet_thresholds(spark):
    # The smaller datasets have too few toxic holdout documents for reliable metrics.
    dataset_dir = data_folder("sf0.1")
    holdout_df = queries.toxicity_scores(spark, dataset_dir).filter("held_out")
    eval_df = holdout_df.join(
        read_table(spark, dataset_dir, "labels").dropna(subset="toxic"), "doc_id"
    )
    metric_exprs = (
        f"sum(predicted * toxic) / sum({name})" for name in ("toxic", "predicted")
    )
    recall, precision = eval_df.selectExpr(*metric_exprs).first()
    assert recall >= 0.9 and precision >= 0.95


@pytest.mark.parametrize("name", ["exact_dedup", "near_dedup", "mix"])
def test_keeps_max_text_for_duplicate_id(spark, name):
    docs_df = make_corpus(
        spark,
        *((1, text, "x", 1) for text in ("a", "c", None, "b")),
        columns=DOCUMENTS_SCHEMA,
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert_rows(result_df.select("text").distinct(), ("c",))


def test_each_stage_transforms_previous_stage_output(spark, data_dir, tmp_path):
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    *filtered_dfs, mixed_df, chunks_df = stage_dfs
    assert all(df.dtypes == mixed_df.dtypes for df in filtered_dfs)
    all_ids, quality_ids, exact_dedup_ids, near_dedup_ids = (
        set(collect_by_id(df)) for df in filtered_dfs
    )
    assert (
        all_ids
        > quality_ids
        > exact_dedup_ids
        > near_dedup_ids
        >= set(collect_by_id(mixed_df.groupBy("doc_id").count()))
    )
    assert mixed_df.count() > 1.3 * len(near_dedup_ids)
    packed_counts_df = chunks_df.filter("start = 0").groupBy("doc_id").count()
    assert collect_by_id(packed_counts_df, "count") == collect_by_id(
        mixed_df.groupBy("doc_id").count(), "count"
    )


@pytest.mark.parametrize(
    ("rows", "packed"),
    [
        ([], []),
        (
            [
                *[(1, "a b", None, None)] * 2,
                (2, "A B", "x", 3),
                (3, None, "x", 0),
                (None, "c", "", 1),
            ],
            [(1, 3), (1, 2)],
        ),
    ],
    ids=["empty", "odd"],
)
def test_pipeline_handles_edge_cases_without_labels(spark, tmp_path, rows, packed):
    make_corpus(spark, *rows, columns=DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, "doc_id BIGINT, quality INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "length"), *packed
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality", [1, 1, 2, 3, 4, 5, 6, None]),
        ("exact_dedup", [1, 3, 4, 6]),
        ("near_dedup", [1, 4, 5, 6]),
        ("mix", [1, 1, 2, 2, 3, 3, 6, 6]),
        ("pack", [1, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, ids):
    rows = [
        (1, "a b", "x", 3),
        (1, "a b", "x", 3),
        (2, "a  b", "x", 4),
        (3, "A B", "x", None),
    ]
    rows += [
        (4, None, "x", None),
        (5, "", None, 0),
        (6, "long " * 50_000, None, 250_000),
    ]
    docs_df = make_corpus(spark, *rows, (None, "c", "x", 1), columns=DOCUMENTS_SCHEMA)
    make_df(spark, "doc_id BIGINT, quality INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    if name == "pack":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert_rows(result_df.select("doc_id"), *zip(ids))
