"""Remove repeated runs of lines with winnowing, using only DataFrame operations.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum hash of every window of lines as
a fingerprint. Identical windows select the same line, so every repeated run at least one window
long produces a duplicate fingerprint. Matches are extended in both directions and removed as whole
runs. An exact pass over the remainder then finds repeats shorter than a window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.llm.corpus import documents
from nightload.llm.steps import CheckpointManager

LINES = r"split(text, '\n', -1)"
TRIM_CHARS_SQL = r"' \t\r\u000B\u000C'"


def remove_repeated_lines(
    rows: DataFrame,
    min_lines: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 3,
) -> DataFrame:
    """Remove every run of ``min_lines`` or more lines that has an earlier occurrence.

    Occurrences are ordered by document id, then by starting line. Runs are matched against the
    original input, before any removal. Lines are split on line feeds, trimmed, and compared by a
    128-bit hash. Blank lines neither count towards a run nor break it; those inside a removed run
    are removed with it. By default each line is its own run, so only first occurrences and blank
    lines are kept.

    A null text is treated as empty and has no lines. Rows with a null id are dropped, and
    duplicate ids resolve to the greatest text. Other columns are ignored regardless of name, and
    empty input returns no rows.

    Args:
        window: Winnowing window size in lines, raised to ``min_lines`` if smaller. It affects how
            the work is divided, but not the result.

    Returns:
        One row per document: ``doc_id``, ``n_lines``, the zero-based ``removed`` line numbers, and
        the remaining ``text``.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    texts = documents(rows, id_column, text_column)
    result_checkpoints = CheckpointManager(rows.sparkSession)
    window = max(window, min_lines)
    with CheckpointManager(rows.sparkSession) as checkpoints:
        hashed = checkpoints.save(_hashed_lines(texts))
        fingerprints = checkpoints.save(_fingerprints(hashed, window))
        duplicate_fingerprints = (
            fingerprints.groupBy("fingerprint")
            .count()
            .filter("count > 1")
            .drop("count")
        )
        matches = fingerprints.join(
            checkpoints.save(duplicate_fingerprints), "fingerprint"
        )
        # A longer match contains more fingerprints, whose overlapping extensions cover all of it.
        extended_matches = _find_repeat_occurrences(
            _runs(matches.withColumnRenamed("around", "lines"), window), checkpoints
        )
        duplicate_runs = checkpoints.save(
            _runs(extended_matches, min_lines).drop("lines")
        )
        if min_lines < window:
            remaining_runs = _runs(hashed, min_lines).join(
                duplicate_runs, ["doc_id", "top"], "left_anti"
            )
            duplicate_runs = duplicate_runs.unionByName(
                _find_repeat_occurrences(remaining_runs, checkpoints).drop("lines")
            )
        line_numbers = duplicate_runs.selectExpr(
            "doc_id", "explode(sequence(top, bottom)) AS no"
        )
        sorted_line_numbers = F.sort_array(F.collect_set("no")).alias("removed")
        removed_lines = result_checkpoints.save(
            line_numbers.groupBy("doc_id").agg(sorted_line_numbers)
        )
    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    remaining_text_sql = f"""transform(array({LINES}), lines -> array_join(transform(
        array_except(sequence(0, size(lines) - 1), removed), no -> lines[no]), '\\n'))[0]"""
    # Avoid a broadcast: the removed lines grow with the corpus and are far larger than on disk.
    return texts.join(removed_lines.hint("merge"), "doc_id", "left").selectExpr(
        "doc_id",
        f"if(text = '', 0L, size({LINES})) AS n_lines",
        "coalesce(removed, array()) AS removed",
        f"if(removed IS NULL, text, {remaining_text_sql}) AS text",
    )


def _hashed_lines(texts: DataFrame) -> DataFrame:
    """Return each document's non-blank ``lines`` as structs of line number and hash."""
    trimmed_sql = f"transform({LINES}, (line, no) -> struct(no, btrim(line, {TRIM_CHARS_SQL}) AS line))"
    hashed_sql = f"""transform(filter({trimmed_sql}, entry -> entry.line <> ''),
                          entry -> struct(entry.no AS no, unhex(md5(entry.line)) AS hash))"""
    return texts.selectExpr("doc_id", f"{hashed_sql} AS lines")


def _fingerprints(hashed: DataFrame, window: int) -> DataFrame:
    """Select the first minimum-hash line of each window, with its context lines in ``around``."""
    positions_sql = f"""array_distinct(transform(sequence(1, size(lines) - {window} + 1),
        start -> start + array_min(transform(slice(lines, start, {window}),
                                             (line, step) -> struct(line.hash, step))).step))"""
    context_sql = f"slice(lines, greatest(at - {window} + 1, 1), least(at, {window}) + {window} - 1)"
    fingerprints_sql = f"transform({positions_sql}, at -> struct(element_at(lines, at).hash, {context_sql}))"
    eligible_docs = hashed.filter(f"size(lines) >= {window}")
    return eligible_docs.selectExpr(
        "doc_id", f"inline_outer({fingerprints_sql}) AS (fingerprint, around)"
    )


def _runs(segments: DataFrame, length: int) -> DataFrame:
    """Explode segments into all runs of ``length`` lines, each spanning ``top`` to ``bottom``."""
    starts_sql = f"sequence(1, size(lines) - {length} + 1)"
    runs_sql = f"transform({starts_sql}, start -> slice(lines, start, {length}))"
    return (
        segments.filter(f"size(lines) >= {length}")
        .selectExpr("doc_id", f"explode_outer({runs_sql}) AS lines")
        .selectExpr(
            "doc_id", "lines[0].no AS top", f"lines[{length - 1}].no AS bottom", "lines"
        )
    )


def _find_repeat_occurrences(
    runs: DataFrame, checkpoints: CheckpointManager
) -> DataFrame:
    """Return all but the first occurrence of each run, joining to the first instead of pairwise."""
    runs = checkpoints.save(runs).withColumn("run", F.col("lines.hash"))
    first_occurrences = (
        runs.groupBy("run")
        .agg(
            F.expr("min(struct(doc_id, top)) AS first"),
            F.expr("max(struct(doc_id, top)) AS last"),
        )
        .filter("first < last")
        .drop("last")
    )
    duplicate_runs = runs.join(checkpoints.save(first_occurrences), "run").filter(
        "struct(doc_id, top) > first"
    )
    return duplicate_runs.drop("run", "first")
