"""Tests for the rows a job stages before publishing."""

from nightload.plans import progress
from tests.support import assert_rows


def test_staged_rows_are_published_in_bounded_partitions(spark, store, monkeypatch):
    monkeypatch.setattr(progress, "ROWS_PER_STAGED_FILE", 10)
    job = progress.JobProgress(store)
    row_count = 50 * spark.sparkContext.defaultParallelism
    job.stage("rows", spark.range(row_count, numPartitions=1))
    staged_df = job.staged_in_pieces("rows")
    assert_rows(staged_df, *zip(range(row_count)))
    assert max(map(len, staged_df.rdd.glom().collect())) <= 20

    job.stage("rows", spark.range(0))
    assert_rows(job.staged_in_pieces("rows"))
