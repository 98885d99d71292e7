"""Remove boilerplate lines that repeat across a site's pages, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.expressions import let, sorted_contains
from forecourt.llm.frames import stored, unwrap_rows, wrap_rows
from forecourt.operators.joins import join_lookup

_LINE_PADDING = " \t\v\f\r"

_HIDDEN_MARKUP = r"(script|style|head|template)\b.*?(?:</\1\s*+>|\z)|!--.*?(?:-->|\z)"
# HTML elements that start a new line, and the most common entities. The ampersand must be decoded last.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav"
    "|ol|p|pre|section|table|td|th|tr|ul"
)
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def drop_boilerplate(
    pages: DataFrame, site: Column, max_ratio: float = 0.05, min_pages: int = 3
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages of the same ``site``.

    A line must also appear on at least ``min_pages`` pages, so that small sites don't lose all their content. Lines
    are split on line feeds, trimmed, compared by 64-bit hash and counted once per page. Blank lines are kept, and
    remaining lines keep their order and original text. Adds ``n_lines`` and ``n_dropped``.

    Line counts are partially aggregated before the shuffle. A site's boilerplate list is bounded by its mean lines
    per page divided by ``max_ratio``, so it is small enough to join to every page. Large sites are salted.

    Null text stays null, has 0 lines and doesn't count towards its site's pages. A page containing only boilerplate
    becomes empty. Rows with a null site are treated as one site. Duplicate rows count as separate pages, and empty
    input gives empty output. Other columns are preserved, unless they share a name with an added column.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    wrapped_df = wrap_rows(pages, site=site.cast("string"))
    text = F.col("row.text")
    boilerplate_df = _find_boilerplate(
        pages.select(site.cast("string").alias("site"), "text"), max_ratio, min_pages
    )

    def filter_lines(lines: Column) -> Column:
        content_lines = F.filter(
            lines, lambda line: ~sorted_contains(F.col("boilerplate"), _hash_line(line))
        )
        return F.struct(F.array_size(lines).alias("count"), content_lines.alias("kept"))

    cleaned_df = join_lookup(wrapped_df, boilerplate_df, "site", "left").select(
        "row", let(F.split(text, "\n"), filter_lines).alias("lines")
    )
    line_count = F.col("lines.count")
    content_lines = F.col("lines.kept")
    return unwrap_rows(
        cleaned_df.withColumn(
            "row", F.col("row").withField("text", F.array_join(content_lines, "\n"))
        ),
        n_lines=F.coalesce(line_count, F.lit(0)).cast("bigint"),
        n_dropped=F.coalesce(line_count - F.array_size(content_lines), F.lit(0)).cast(
            "bigint"
        ),
    )


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info, port or a leading 'www.', or null if it has no host."""
    host = F.regexp_extract(
        url, r"(?i)^[^/?#]*+//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract the visible text from HTML, with one line per block element."""
    with_breaks = F.regexp_replace(
        html, rf"(?is)<(?:{_HIDDEN_MARKUP}|/?(?:{_BLOCK_TAGS})\b[^<>]*+>)", "\n"
    )
    text = F.regexp_replace(with_breaks, "<[A-Za-z/!?][^<>]*+>", "")
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.array_join(
        F.array_remove(F.transform(F.split(text, "\n"), _trim_line), ""), "\n"
    )


def _find_boilerplate(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Return sorted boilerplate line hashes per site. A blank line is added to every page to get the page count."""
    blank_hash = _hash_line(F.lit(""))
    line_hashes = F.array_distinct(
        F.array_append(F.transform(F.split("text", "\n"), _hash_line), blank_hash)
    )
    lines_df = pages.select("site", F.explode(line_hashes).alias("line"))
    counts_df = lines_df.groupBy("site", "line").agg(F.count("*").alias("pages"))
    repeated_df = stored(counts_df.filter(F.col("pages") >= min_pages))
    totals_df = repeated_df.filter(F.col("line") == blank_hash).select(
        "site", F.col("pages").alias("site_pages")
    )
    candidates_df = join_lookup(
        repeated_df.filter(F.col("line") != blank_hash), totals_df, "site", "inner"
    )
    frequent_df = candidates_df.filter(F.col("pages") / F.col("site_pages") > max_ratio)
    return stored(
        frequent_df.groupBy("site").agg(
            F.sort_array(F.collect_list("line")).alias("boilerplate")
        )
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_LINE_PADDING))


def _hash_line(line: Column) -> Column:
    return F.xxhash64(_trim_line(line))
