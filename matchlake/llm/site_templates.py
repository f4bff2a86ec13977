"""Extract the main text of web pages by removing site boilerplate.

Every element's subtree is hashed by its tags and text, and the hashes are counted per host.
Subtrees that recur across many pages of a host form its template and are removed. Boilerplate that
varies between pages, such as reader comments, is identified from hints in the markup instead, as
is the template of a host with too few pages to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
)

from matchlake.functions.expressions import named_exprs
from matchlake.llm.columns import add_fields, join_lookup, unique_column_name
from matchlake.llm.tasks import main_text
from matchlake.operators.joins import join_aggregate
from matchlake.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"


def learn_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.02
) -> DataFrame:
    """Return one row per ``host`` of ``url`` that has a template, with two arrays of subtree hashes.

    ``recurring`` subtrees appear on at least ``min_pages`` and ``min_share`` of the host's pages.
    They are removed if they are containers, such as rotating adverts. ``site_wide`` subtrees appear
    on at least half the pages plus two, and are removed even if they are plain article paragraphs.

    Duplicate articles count as one page. Regardless of a host's page count, the number of hashes in
    its row is bounded by ``1 / min_share`` times the average per page.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    outline = arrow_udf(main_text.outlines, main_text.OUTLINE_SCHEMA)(_html_bytes())
    deduped = materialize(
        pages.select(_host().alias("host"), inline(array(outline)))
        .filter("host IS NOT NULL")
        .groupBy("host", "identity")
        .agg(F.min("subtrees").alias("subtrees"))
    )
    counts = (
        deduped.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(*named_exprs(pages="count(*)"))
        .filter(col("pages") >= min_pages)
    )
    return (
        join_aggregate(
            counts,
            deduped.groupBy("host").agg(*named_exprs(host_pages="count(*)")),
            ["host"],
        )
        .filter(col("pages") >= min_share * col("host_pages"))
        .groupBy("host")
        .agg(
            *named_exprs(
                site_wide="collect_list(subtree) FILTER (WHERE pages >= host_pages / 2 + 2)",
                recurring="collect_list(subtree)",
            )
        )
    )


def with_main_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Add ``text``, the article extracted from each page's ``html``, and ``n_template_blocks``.

    Character references are decoded, whitespace within a block (including ``<br>``) is collapsed to
    one space, and blocks are joined with newlines. ``templates`` are learned from ``pages`` if not
    provided.

    Pages without an article, including null and empty ones, get an empty text. Malformed HTML is
    parsed on a best-effort basis. A page without a host has no template. Duplicate rows are
    preserved, each with its text.
    """
    templates = materialize(learn_templates(pages)) if templates is None else templates
    template_col = unique_column_name(pages, "template")
    host_templates = templates.select(
        "host", struct("site_wide", "recurring").alias(template_col)
    )
    extract_udf = arrow_udf(main_text.articles, main_text.ARTICLE_SCHEMA)
    article = extract_udf(
        _html_bytes(), col(template_col)["site_wide"], col(template_col)["recurring"]
    )
    return add_fields(
        join_lookup(pages, _host(), host_templates, "host"), article
    ).drop(template_col)


def _host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))


def _html_bytes() -> Column:
    return col("html").cast("binary")
