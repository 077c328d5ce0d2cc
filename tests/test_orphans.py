"""Tests for finding foreign keys with no matching parent row."""

from nightload.operators.integrity import find_orphans
from tests.support import assert_rows, make_df


def test_find_orphans_avoids_join_that_could_buffer_all_parents(spark, capsys):
    foreign_keys = [("a", 1), ("a", 2), ("a", 2), ("b", 1), ("a", None), ("a", None)]
    children_df = make_df(spark, "shop STRING, id INT", *foreign_keys)
    parents_df = make_df(
        spark, "id BIGINT, shop STRING", (1, "a"), (1, "a"), (None, "a"), (2**40, "c")
    )
    orphans_df = find_orphans(children_df, parents_df, ["shop", "id"])
    assert_rows(orphans_df, ("a", 2, 2), ("b", 1, 1), ("a", None, 2))
    assert orphans_df.dtypes == [*children_df.dtypes, ("orphans", "bigint")]
    orphans_df.explain()
    assert "Join" not in capsys.readouterr().out
