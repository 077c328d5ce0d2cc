"""Allow or block URLs using explicit rules, falling back to a tree of path templates.

The tree has one root per host and is built level by level. Variable segments become wildcards, and
branches with statistically indistinguishable labels are merged so that their subtrees pool their
counts. A node's purity is its fraction of bad pages, smoothed towards its parent's purity so that a
few labels in a small branch carry less weight than the many in its ancestors.

Templates use ``{n}`` for digits, ``{id}`` for a long hexadecimal id, ``{any}`` for segments too
rare to have their own branch, and ``*`` for merged branches.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.llm.corpus import quote_identifier, text_or_empty
from nightload.llm.steps import CheckpointManager

ALLOW, BLOCK = "allow", "block"
COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the ``path`` prefix on ``host`` and all of its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule can allow or block, not {self.verdict!r}")


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for building the template tree and classifying its templates.

    Attributes:
        min_pages: Minimum page count for a segment to get its own branch.
        max_z: Branches merge if their bad-page rates are within this many standard errors.
        smoothing: Weight of the parent's purity, as a pseudocount of labels.
        block_from: Purity threshold at or above which a template is blocked.
        depth: Maximum levels below a host. The last treats the rest of the path as one segment.
    """

    min_pages: int = 5
    max_z: float = 2.0
    smoothing: float = 4.0
    block_from: float = 0.7
    depth: int = 6


def classify_urls(
    rows: DataFrame,
    rules: Sequence[Rule],
    is_bad: Column,
    settings: TemplateConfig = TemplateConfig(),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each row's URL by the longest matching rule, falling back to its template.

    Block rules take precedence over allow rules of equal length. A URL that is null or lacks
    ``://`` has an empty host and path. With no labels, all templates are allowed. Every row is
    classified and counted, including those with null or duplicate ids. Other columns are ignored
    regardless of name, and empty input produces empty output.

    Args:
        is_bad: The row's label: true, false, or null if unlabelled. Pages blocked by a rule count
            as bad, so that rules generalize to similar paths.

    Returns:
        Per row: ``page_id``, ``host``, ``path``, the ``rule`` as host and path or null, the
        ``verdict``, the ``template`` and its ``purity``.
    """
    checkpoints = CheckpointManager(rows.sparkSession)
    url = text_or_empty(url_column)
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    pages = checkpoints.save(
        rows.select(
            F.col(quote_identifier(id_column)).alias("page_id"),
            F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
                "host"
            ),
            path.alias("path"),
            is_bad.alias("is_bad"),
        ).select(
            "*",
            _longest_matching_rule(rules).alias("rule"),
            _path_pattern(F.col("path")).alias("shape"),
        )
    )
    label = F.when(F.col("rule.verdict") == BLOCK, True).otherwise(F.col("is_bad"))
    patterns = pages.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count(label).alias("labelled"),
        F.count_if(label).alias("bad"),
    )
    template_verdict = F.when(F.col("purity") >= settings.block_from, BLOCK).otherwise(
        ALLOW
    )
    return pages.join(
        _assign_templates(checkpoints.save(patterns), settings, checkpoints),
        ["host", "shape"],
    ).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict == ALLOW)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("STRUCT<name: STRING, verdict: STRING>")
    )


def _path_pattern(path: Column) -> Column:
    without_ids = F.regexp_replace(path, r"(?<=/)[0-9a-fA-F-]{16,}+(?![^/.])", "{id}")
    return F.regexp_replace(without_ids, "[0-9]+", "{n}")


def _assign_templates(
    patterns: DataFrame, settings: TemplateConfig, checkpoints: CheckpointManager
) -> DataFrame:
    """Traverse the tree to assign a ``template`` and ``purity`` to each ``host`` and ``shape``."""
    labelled_count, bad_count = patterns.select(F.sum("labelled"), F.sum("bad")).first()
    # Cap the prior so that an unlabelled host is allowed regardless of other hosts' bad-page rates.
    prior = min((bad_count or 0) / ((labelled_count or 0) + 1), settings.block_from / 2)
    roots = _aggregate_counts(patterns, "host").withColumn("purity", F.lit(prior))
    roots = roots.select(
        "host",
        F.col("host").alias("template"),
        _smoothed_purity(settings).alias("purity"),
    )
    segments = F.slice(F.split("shape", "/", settings.depth + 1), 2, settings.depth)
    level = checkpoints.save(
        patterns.join(checkpoints.save(roots), "host").withColumn("ahead", segments)
    )
    resolved = level.filter("size(ahead) = 0")
    while not (pending := level.filter("size(ahead) > 0")).isEmpty():
        pending = pending.withColumn("segment", F.col("ahead")[0])
        children = checkpoints.save(
            _build_child_templates(pending, settings, checkpoints)
        )
        level = checkpoints.save(
            pending.drop("purity")
            .join(children, ["template", "segment"])
            .withColumns(
                {
                    "template": F.col("child"),
                    "ahead": F.slice("ahead", 2, settings.depth),
                }
            )
            .select(*resolved.columns)
        )
        resolved = resolved.union(level.filter("size(ahead) = 0"))
    return resolved.select("host", "shape", "template", "purity")


def _build_child_templates(
    pending: DataFrame, settings: TemplateConfig, checkpoints: CheckpointManager
) -> DataFrame:
    """Return the ``child`` template and its ``purity`` for each ``template`` and next ``segment``.

    Each branch is compared with a baseline (``trunk``), the sibling with the most labels, and is
    merged with it unless a two-proportion z-test finds a significant difference. Siblings are never
    collected in one place.
    """
    segments = _aggregate_counts(pending, "template", "purity", "segment").withColumn(
        "branch", F.expr(f"if(pages < {settings.min_pages}, '{{any}}', segment)")
    )
    branches = checkpoints.save(
        _aggregate_counts(segments, "template", "purity", "branch")
    )
    baselines = branches.groupBy("template").agg(
        F.expr("max(struct(labelled, bad)) AS trunk")
    )
    pooled_rate = F.expr("try_divide(bad + trunk.bad, labelled + trunk.labelled)")
    inverse_count_sum = F.expr(
        "try_divide(1, labelled) + try_divide(1, trunk.labelled)"
    )
    variance = pooled_rate * (1 - pooled_rate) * inverse_count_sum
    rate_diff = F.expr(
        "try_divide(bad, labelled) - try_divide(trunk.bad, trunk.labelled)"
    )
    is_significant = F.abs(rate_diff) > settings.max_z * F.sqrt(variance)
    # Segments never contain a slash, so it is a safe sentinel for the merged group.
    grouped = branches.join(checkpoints.save(baselines), "template").withColumn(
        "merged", F.when(is_significant, F.col("branch")).otherwise("/")
    )
    name = F.expr("if(count(*) = 1, min(branch), '*')")
    groups = grouped.groupBy("template", "purity", "merged").agg(
        *_count_aggregates(), name.alias("name")
    )
    groups = groups.select(
        "template", "merged", "name", _smoothed_purity(settings).alias("purity")
    )
    return (
        grouped.select("template", "branch", "merged")
        .join(checkpoints.save(groups), ["template", "merged"])
        .join(segments.select("template", "branch", "segment"), ["template", "branch"])
        .selectExpr(
            "template", "segment", "concat(template, '/', name) AS child", "purity"
        )
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(column).alias(column) for column in COUNT_COLUMNS]


def _aggregate_counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*_count_aggregates())


def _smoothed_purity(settings: TemplateConfig) -> Column:
    """Compute a node's purity from its counts, using its parent's ``purity`` as the prior."""
    prior_weight = settings.smoothing
    return (F.col("bad") + prior_weight * F.col("purity")) / (
        F.col("labelled") + prior_weight
    )
