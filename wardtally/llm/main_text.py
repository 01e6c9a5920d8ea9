"""Extract the main text of web pages using per-host voting on content paths.

Scoring a page in isolation is unreliable: a long sidebar can outscore a short article. Pages on
the same host share templates, so each page votes for the generalised DOM path of its best
container, and text is then extracted from every page using its host's top-voted paths.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    length,
    lower,
    regexp_extract,
    sort_array,
    struct,
)

from wardtally.llm.page_outline import Outline
from wardtally.operators.columns import require_columns
from wardtally.operators.joins import aggregate_by
from wardtally.operators.picking import keep_top_n_per_key
from wardtally.scratch import materialise_lookup

# A host may have several templates, so also keep paths with enough votes relative to the top one.
PATHS_PER_HOST = 4
MIN_SHARE_OF_TOP_VOTES = 0.25
MIN_VOTES = 2


def find_content_paths(pages: DataFrame) -> DataFrame:
    """Return the main content ``paths`` for each ``host``, in descending order of votes.

    Each row with a host and some prose counts as one vote. Ties go to the path that sorts first.
    """
    require_columns(pages, ["url", "html"], "The pages")
    best_path_udf = arrow_udf(_find_best_paths, "string")
    page_paths = pages.select(
        extract_host("url").alias("host"), best_path_udf("html").alias("path")
    )
    vote_counts = aggregate_by(
        page_paths.filter("host <> ''"), ["host", "path"], votes=count("path")
    )
    order = [desc("votes"), "path"]
    top_paths = keep_top_n_per_key(
        vote_counts.filter(col("votes") >= MIN_VOTES), ["host"], order, PATHS_PER_HOST
    )
    ranked = sort_array(collect_list(struct("position", "votes", "path")))
    filter_expr = f"filter(ranked, one -> one.votes >= {MIN_SHARE_OF_TOP_VOTES} * ranked[0].votes)"
    by_host = aggregate_by(top_paths, ["host"], ranked=ranked)
    return by_host.selectExpr("host", f"{filter_expr}.path AS paths")


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract each page's article, without menus, sidebars, adverts, forms, comments or markup.

    Character references are decoded, whitespace within a block collapses to one space, and blocks
    are joined with newlines. Text is extracted at the first host path that matches the page. If
    none matches, or the URL is null or has no host, extraction falls back to the page's best
    container. Invalid UTF-8 bytes become U+FFFD. Extra columns are ignored, and empty input
    produces empty output.

    Only votes are aggregated. Pages are then joined to their hosts' paths. Spark broadcasts the
    paths if they are small enough, and otherwise splits partitions skewed by large hosts.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html``.
        paths: Output of :func:`find_content_paths` for another crawl. Computed from ``pages`` by
            default.

    Returns:
        One row per input row, including duplicates and null ids: ``page_id``, ``url``, ``text``
        and ``n_chars``. The text is empty if the HTML is null or contains no article.
    """
    require_columns(pages, ["page_id", "url", "html"], "The pages")
    paths = materialise_lookup(find_content_paths(pages) if paths is None else paths)
    extract_udf = arrow_udf(_extract_texts_at_paths, "string")
    return (
        pages.select("page_id", "url", "html", extract_host("url").alias("host"))
        .join(paths, "host", "left")
        .select("page_id", "url", extract_udf("html", "paths").alias("text"))
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def extract_host(url: Column | str) -> Column:
    """Return a URL's lower-cased host without user or port, or an empty string if it has none."""
    return lower(
        regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1)
    )


def _parse_outline(html: pa.Scalar) -> Outline:
    return Outline(str(html.as_buffer() or b"", errors="replace"))


def _find_best_paths(pages: pa.Array) -> pa.Array:
    def find_best_path(outline: Outline) -> str | None:
        container = outline.best_container()
        return outline.path_to(container) if container.score else None

    return pa.array(map(find_best_path, map(_parse_outline, pages)), pa.string())


def _extract_texts_at_paths(pages: pa.Array, host_paths: pa.Array) -> pa.Array:
    def extract_text(html: pa.Scalar, paths: pa.Scalar) -> str:
        outline = _parse_outline(html)
        matched_containers = next(
            filter(None, map(outline.at_path, paths.as_py() or ())), None
        )
        return outline.text_in(matched_containers or [outline.best_container()])

    return pa.array(map(extract_text, pages, host_paths), pa.string())
