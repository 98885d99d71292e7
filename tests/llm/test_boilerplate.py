import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.llm.boilerplate import (
    drop_boilerplate,
    extract_host,
    extract_visible_text,
)
from forecourt.llm.queries import pages_without_boilerplate
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import (
    make_df,
    max_partition_share,
    explain_plan,
    collect_rows,
    session_settings,
)

SCHEMA = "host string, text string"


def naive_remove_boilerplate(rows, max_ratio, min_pages):
    pages = [
        (host, {line.strip(" \t\v\f\r") for line in text.split("\n")})
        for host, text in rows
        if text is not None
    ]
    totals = Counter(host for host, _ in pages)
    line_counts = Counter(
        (host, line) for host, page_lines in pages for line in page_lines if line
    )
    for host, text in rows:
        lines = [] if text is None else text.split("\n")
        counts = [line_counts[host, line.strip(" \t\v\f\r")] for line in lines]
        content = [
            line
            for line, count in zip(lines, counts)
            if count < min_pages or count / totals[host] <= max_ratio
        ]
        yield host, None if text is None else "\n".join(content), len(lines), len(
            lines
        ) - len(content)


@pytest.mark.parametrize("max_ratio, min_pages", [(0.05, 3), (0.3, 2), (0.5, 1)])
def test_drop_boilerplate_matches_reference(spark, at_scale, max_ratio, min_pages):
    rng = random.Random(2)

    def make_page():
        lines = [
            f"line {int(rng.paretovariate(0.7))}{rng.choice(['', '', ' ', chr(13)])}"
            for _ in range(6)
        ]
        return "\n".join(rng.sample([*lines, ""], rng.randrange(1, 8)))

    rows = [
        (rng.choice(["hot"] * 5 + ["a", "b", "", None]), make_page())
        for _ in range(400)
    ]
    rows += [("a", text) for text in EDGE_CASE_TEXTS] + [
        ("half", "menu\nx"),
        ("half", "y"),
        ("alone", "line 1\nline 1"),
    ]
    pages = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "boilerplate", "n_lines"
    )
    cleaned = drop_boilerplate(pages, F.col("host"), max_ratio, min_pages)
    expected = Counter(
        (*row, "mine") for row in naive_remove_boilerplate(rows, max_ratio, min_pages)
    )
    assert (
        Counter(collect_rows(cleaned, "host", "text", "n_lines", "n_dropped", "site"))
        == expected
    )


def test_handles_long_duplicate_pages_and_empty_input(spark):
    body = "\n".join(f"line {i}" for i in range(50_000))
    pages = make_df(spark, SCHEMA, [("a", body), ("a", body), ("a", f"{body}\nown")])
    cleaned = drop_boilerplate(pages, F.col("host"))
    assert sorted(collect_rows(cleaned, "text", "n_dropped")) == [
        ("", 50_000),
        ("", 50_000),
        ("own", 50_000),
    ]
    assert drop_boilerplate(pages.limit(0), F.col("host")).count() == 0


def test_skewed_host_is_spread_across_partitions(spark, at_scale):
    pages = spark.range(4000).selectExpr(
        "concat('menu\\n', id) AS text", "IF(id % 9 = 0, 'other', 'hot') AS host"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert max_partition_share(drop_boilerplate(pages, F.col("host"))) < 0.35


def test_extracts_host_from_url(spark):
    hosts = {
        "HTTPS://me@WWW.Example.com:80/a@b": "example.com",
        "//m.example.com?x=//y": "m.example.com",
    }
    hosts |= {"http://[::1]:8/": "[::1]", "/a//b": None, "": None, None: None}
    assert (
        dict(
            collect_rows(
                make_df(spark, "url string", zip(hosts)),
                "url",
                extract_host(F.col("url")),
            )
        )
        == hosts
    )


def test_visible_text_has_one_line_per_block_element(spark):
    html = '<!DOCTYPE html><head><title>t</title></head><header>a <b>b</b></header><script>x="</p>"</script>'
    html += "<!-- <p>hidden --><P class=x> 1 < 2 &amp;lt; <br/>c<style>never closed"
    actual = collect_rows(
        make_df(spark, "html string", [(html,), (None,)]),
        extract_visible_text(F.col("html")),
    )
    assert actual == [("a b\n1 < 2 &lt;\nc",), (None,)]


def test_sample_pages_match_reference_without_python_udfs(spark, sample):
    rows = collect_rows(
        spark.read.parquet(f"{sample}/pages.parquet"),
        extract_host(F.col("url")),
        extract_visible_text(F.col("html")),
    )
    cleaned = pages_without_boilerplate(spark, sample)
    expected = Counter(naive_remove_boilerplate(rows, 0.05, 3))
    assert Counter(collect_rows(cleaned.drop("page_id"))) == expected and any(
        n_dropped for *_, n_dropped in expected
    )
    assert not any(
        keyword in explain_plan(cleaned) for keyword in ("Python", "Arrow", "Pandas")
    )
