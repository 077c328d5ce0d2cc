"""Tests for URL rules and path templates on synthetic URLs."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from nightload.llm.page_labels import extract_main_text
from nightload.llm.queries import URL_RULES, url_verdicts
from nightload.llm.urls import TemplateConfig, classify_urls
from tests.llm.support import collect_by_id, make_corpus, random_words
from tests.support import assert_rows, make_df

COLUMNS = "page_id BIGINT, url STRING, spam BOOLEAN"


def reference_template_tree(
    pages: list[tuple], template: str, parent_purity: float
) -> dict[int, tuple[str, float]]:
    """Return each page's template and purity, given a node's (id, segments, label) tuples."""

    def count_labels(group: list[tuple]) -> tuple[int, int]:
        labels = [label for *_, label in group if label is not None]
        return len(labels), sum(labels)

    n_labelled, n_spam = count_labels(pages)
    purity = (n_spam + 4 * parent_purity) / (n_labelled + 4)
    assignments = {
        page_id: (template, purity) for page_id, segments, _ in pages if not segments
    }
    first_segments = [segments[0] for _, segments, _ in pages if segments]
    branches = defaultdict(list)
    for page_id, segments, label in pages:
        if segments:
            name = segments[0] if first_segments.count(segments[0]) >= 5 else "{any}"
            branches[name].append((page_id, segments[1:], label))
    (n_baseline, n_baseline_spam), merged = (
        max(map(count_labels, branches.values()), default=(0, 0)),
        [],
    )
    for name, group in branches.items():
        n_labelled, n_spam = count_labels(group)
        pooled_rate = (n_spam + n_baseline_spam) / max(n_labelled + n_baseline, 1)
        std_error = n_labelled and math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / n_labelled + 1 / n_baseline)
        )
        if (
            n_labelled
            and abs(n_spam / n_labelled - n_baseline_spam / n_baseline) > 2 * std_error
        ):
            assignments |= reference_template_tree(group, f"{template}/{name}", purity)
        else:
            merged.append(name)
    if merged:
        merged_pages = [page for name in merged for page in branches[name]]
        assignments |= reference_template_tree(
            merged_pages, f"{template}/{'*' if merged[1:] else merged[0]}", purity
        )
    return assignments


def test_longest_matching_host_and_path_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.ORG/es/x?a=/b#c": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/://b.org/": ("É.com", "/de/://b.org/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://a.net" + "/x" * 20_000: ("a.net", "/x" * 20_000, None, "allow"),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, "allow")),
    }
    pages_df = make_corpus(
        spark, *((None, url, None) for url in [*cases, None]), columns=COLUMNS
    )
    classified_df = classify_urls(
        pages_df, URL_RULES, F.col("spam"), TemplateConfig(depth=2)
    )
    assert_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        *cases.values(),
        cases[None],
    )


def test_merges_similar_branches_and_blocks_unlabelled_pages_in_spam_template(spark):
    def make_pages(prefix: str, count: int, spam: bool | None):
        return [(i, f"http://{prefix}/{i}.html", spam) for i in range(count)]

    rows = make_pages("a.net/news", 40, False) + make_pages("a.net/sport", 30, False)
    rows += make_pages("a.net/sport", 1, True) + make_pages("a.net/deals", 20, True)
    rows += make_pages("a.net/deals", 3, None) + make_pages("b.net/deals", 1, True)
    classified_df = classify_urls(
        make_corpus(spark, *rows, columns=COLUMNS), [], F.col("spam")
    )
    assert_rows(
        classified_df.groupBy("template", "verdict").count(),
        ("a.net/*/{n}.html", "allow", 71),
        ("a.net/deals/{n}.html", "block", 23),
        ("b.net/{any}/{any}", "allow", 1),
    )


def test_empty_input_returns_no_verdicts(spark):
    assert (
        classify_urls(
            make_corpus(spark, columns=COLUMNS), URL_RULES, F.col("spam")
        ).collect()
        == []
    )


def test_templates_and_purities_match_recursive_reference(spark):
    rng = random.Random(0)
    rows = []
    pages_by_host = defaultdict(list)
    spam_rates = {"news": 0.05, "sport": 0.1, "deals": 0.95, "p7": 0.5, "tag": 0.8}
    for page_id in range(900):
        (host,) = rng.choices(["a.net", "b.net", "c.net"], [30, 8, 1])
        section = rng.choice([*spam_rates])
        leaves = [f"{page_id}.html", "print", chr(97 + page_id % 26)]
        segments = [section, *rng.choices(leaves, k=2)][: rng.randrange(4)]
        label = rng.random() < spam_rates[section] if rng.random() < 0.8 else None
        rows.append((page_id, "/".join([f"http://{host}", *segments]), label))
        pages_by_host[host].append(
            (page_id, [re.sub("[0-9]+", "{n}", s) for s in segments], label)
        )
    labels = [label for *_, label in rows if label is not None]
    prior = min(sum(labels) / (len(labels) + 1), 0.35)
    classified_df = classify_urls(
        make_corpus(spark, *rows, columns=COLUMNS), [], F.col("spam")
    )
    assert collect_by_id(classified_df, "template", "purity", "verdict") == {
        page_id: (
            template,
            pytest.approx(purity),
            "block" if purity >= 0.7 else "allow",
        )
        for host, pages in pages_by_host.items()
        for page_id, (template, purity) in reference_template_tree(
            pages, host, prior
        ).items()
    }


def test_query_blocks_only_low_quality_template_on_mixed_host(spark, tmp_path):
    rng = random.Random(1)

    def make_text(is_good: bool) -> str:
        return " ".join(random_words(rng, 60, 100_000 if is_good else 3))

    def make_page(section: str, is_good: bool | None) -> tuple:
        html = (
            None
            if is_good is None
            else f"<p>{make_text(is_good)}</p><footer>casino ads</footer>"
        )
        return f"http://casino.example.net/{section}/{rng.randrange(1000)}", html

    pages = [make_page("stories", i > 1) for i in range(30)] + [
        make_page("tags", i < 2) for i in range(25)
    ]
    pages += [make_page("stories", None), make_page("tags", None)]
    tables = {
        "documents": make_corpus(spark, *((i, make_text(i % 2)) for i in range(200))),
        "labels": make_df(
            spark, "doc_id BIGINT, quality INT", *((i, i % 2) for i in range(200))
        ),
        "pages": make_corpus(
            spark,
            *((1, *row) for row in pages),
            columns="page_id BIGINT, url STRING, html STRING",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_rows(
        url_verdicts(spark, str(tmp_path)).groupBy("template", "verdict").count(),
        ("casino.example.net/stories/{n}", "allow", 31),
        ("casino.example.net/tags/{n}", "block", 26),
    )


def test_extract_main_text_strips_markup_and_boilerplate(spark):
    cases = {
        '<script>t="</p>"</script><NAV>x</NAV>a<!-- <p>e -->': "a",
        "<h1>A</h1> <p>b <b>c</b><br>d": "A\nb c\nd",
        "<p>1 < 2 &amp;lt; &quot;3&quot;<footer>never closed": '1 < 2 &lt; "3"',
        "<p>" * 50_000 + "<a " * 50_000: ("<a " * 50_000).strip(),
        **dict.fromkeys(["<style>p{}</style>", "", None], ""),
    }
    html_df = make_df(spark, "html STRING", *zip(cases))
    assert_rows(
        html_df.select("html", extract_main_text(F.expr("nvl(html, '')"))),
        *cases.items(),
    )
