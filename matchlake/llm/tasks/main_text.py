"""Hash page subtrees for template detection, and extract each page's main text."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import accumulate, compress

import pyarrow as pa

from matchlake.llm.tasks.arrays import to_struct_array
from matchlake.llm.tasks.html_tree import Element, Page, hash_parts, parse

OUTLINE_SCHEMA = "struct<identity: bigint, subtrees: array<bigint>>"
ARTICLE_SCHEMA = "struct<text: string, n_template_blocks: bigint>"

# Tags that sites use to wrap inserted content such as widgets; other tags make up body text.
_CONTAINER_TAGS = frozenset("aside div footer form header nav section".split())
_TITLE_DISTANCE = 3
_MENU_LINK_SHARE = 0.7
_UNMARKED_ARTICLE_SHARE = 2 / 3


def outlines(htmls: pa.Array) -> pa.Array:
    """Return each page's distinct subtree hashes and an ``identity`` for deduplicating articles.

    The identity hashes the ``h1`` title in the main content and the longest non-boilerplate block.
    If there is no such title, it hashes all non-boilerplate text.
    """
    identities, subtrees = [], []
    for page in _parse_pages(htmls):
        title_indices = [
            elem.first for elem in page.elements if elem.tag == "h1" and elem.in_main
        ]
        key_blocks = list(
            compress(page.blocks, _flag_blocks_outside(page, _find_boilerplate(page)))
        )
        if title_indices:
            key_blocks = [
                page.blocks[title_indices[0]],
                max(key_blocks, key=len, default=""),
            ]
        identities.append(hash_parts(key_blocks))
        subtrees.append(sorted({elem.digest for elem in page.elements}))
    return to_struct_array(
        identity=pa.array(identities, pa.int64()),
        subtrees=pa.array(subtrees, pa.list_(pa.int64())),
    )


def articles(htmls: pa.Array, site_wide: pa.Array, recurring: pa.Array) -> pa.Array:
    """Extract each page's main text and count its template blocks.

    ``site_wide`` holds the subtree hashes found on most pages of the same host, and ``recurring``
    those found on some of them.
    """
    texts, template_counts = [], []
    for page, site_wide_hashes, recurring_hashes in zip(
        _parse_pages(htmls), _iter_sets(site_wide), _iter_sets(recurring)
    ):
        is_content, is_template = _classify_blocks(
            page, site_wide_hashes, recurring_hashes
        )
        texts.append("\n".join(compress(page.blocks, is_content)))
        template_counts.append(sum(is_template))
    return to_struct_array(
        text=pa.array(texts, pa.string()),
        n_template_blocks=pa.array(template_counts, pa.int64()),
    )


def _classify_blocks(
    page: Page, site_wide: Collection[int], recurring: Collection[int]
) -> tuple[list[bool], list[bool]]:
    """Return two per-block masks: one for main content and one for the site template."""
    template = [elem for elem in page.elements if elem.digest in site_wide]
    recurring_containers = [
        elem
        for elem in page.elements
        if elem.digest in recurring and elem.tag in _CONTAINER_TAGS
    ]
    boilerplate = _find_boilerplate(page)
    # Keep recurring containers that hold most of the remaining text: they are a republished article.
    remaining_weight = sum(_compute_block_weights(page, template + boilerplate))
    if (
        2
        * sum(
            _compute_block_weights(page, template + boilerplate + recurring_containers)
        )
        >= remaining_weight
    ):
        template += recurring_containers

    weights = _compute_block_weights(page, template + boilerplate)
    headings = (
        elem for elem in page.elements if elem.tag == "h1" and elem.first < len(weights)
    )
    titles = [elem for elem in headings if weights[elem.first]]
    region = _find_main_region(page, weights, titles)
    is_content = [
        weight > 0
        and region.first <= i < region.end
        and (region.is_main or link_chars < _MENU_LINK_SHARE * len(block))
        for i, (block, link_chars, weight) in enumerate(
            zip(page.blocks, page.link_chars, weights)
        )
    ]
    # The title may appear just before the element that contains the article body.
    for title in titles:
        is_content[title.first] |= (
            region.first - _TITLE_DISTANCE <= title.first < region.end
        )
    return is_content, [
        not is_outside for is_outside in _flag_blocks_outside(page, template)
    ]


def _find_main_region(page: Page, weights: list[int], titles: list[Element]) -> Element:
    """Find the element marked as main content, or else the smallest with a title and most text.

    Multiple small, untitled articles are treated as teasers rather than main content.
    """
    prefix_sums = [0, *accumulate(weights)]
    has_title = _make_contains_predicate(page, titles)

    def get_weight(elem: Element) -> int:
        return prefix_sums[elem.end] - prefix_sums[elem.first]

    remaining = [
        elem for elem in page.elements if get_weight(elem) or elem.first == elem.end
    ]
    for tags in (("article",), ("main", "div", "section")):
        candidates = [elem for elem in remaining if elem.is_main and elem.tag in tags]
        best = max(
            candidates,
            key=lambda elem: (has_title(elem), get_weight(elem)),
            default=None,
        )
        if best and (
            len(candidates) == 1
            or has_title(best)
            or 3 * get_weight(best) > prefix_sums[-1]
        ):
            return best
    min_weight = _UNMARKED_ARTICLE_SHARE * prefix_sums[-1]
    titled = (
        elem for elem in page.elements if elem.end - elem.first > 1 and has_title(elem)
    )
    return next(
        (elem for elem in titled if get_weight(elem) >= min_weight),
        Element("", 0, len(weights)),
    )


def _find_boilerplate(page: Page) -> list[Element]:
    """Return the elements declared or hinted to be boilerplate, such as menus and adverts.

    Hints, such as the class ``content-sidebar-wrap``, are ignored on elements that wrap the article.
    """

    def find_by_tag(*tags: str) -> list[Element]:
        return [elem for elem in page.elements if elem.tag in tags]

    prefix_sums = [0, *accumulate(map(len, page.blocks))]
    has_title = _make_contains_predicate(page, find_by_tag("h1"))
    has_heading = _make_contains_predicate(page, find_by_tag("h2", "h3"))
    has_landmark = _make_contains_predicate(
        page, [elem for elem in find_by_tag("h1", "main") if elem.in_main][:1]
    )
    candidates = [elem for elem in page.elements if elem.is_furniture or elem.is_hinted]
    all_blocks_flagged = not any(_flag_blocks_outside(page, candidates))
    has_fallback_article = _make_contains_predicate(
        page, find_by_tag("article")[:1] if all_blocks_flagged else []
    )

    def wraps_article(elem: Element) -> bool:
        n_chars = prefix_sums[elem.end] - prefix_sums[elem.first]
        is_outer = elem.is_main or not elem.in_main
        return (
            (is_outer and (has_landmark(elem) or has_fallback_article(elem)))
            or (has_title(elem) and 2 * n_chars > prefix_sums[-1])
            or (elem.tag == "form" and has_heading(elem) and n_chars == prefix_sums[-1])
        )

    return [elem for elem in candidates if elem.is_furniture or not wraps_article(elem)]


def _compute_block_weights(page: Page, excluded: list[Element]) -> list[int]:
    """Weight each block by its non-link character count (minimum 1), or 0 if it is excluded."""
    block_stats = zip(
        page.blocks, page.link_chars, _flag_blocks_outside(page, excluded)
    )
    return [
        max(len(block) - link_chars, 1) * is_included
        for block, link_chars, is_included in block_stats
    ]


def _flag_blocks_outside(page: Page, elements: Iterable[Element]) -> list[bool]:
    depth_deltas = [0] * (len(page.blocks) + 1)
    for elem in elements:
        depth_deltas[elem.first] += 1
        depth_deltas[elem.end] -= 1
    return [depth == 0 for depth in accumulate(depth_deltas[:-1])]


def _make_contains_predicate(
    page: Page, targets: Iterable[Element]
) -> Callable[[Element], bool]:
    target_starts = {elem.first for elem in targets}
    prefix_sums = [0, *accumulate(i in target_starts for i in range(len(page.blocks)))]
    return lambda elem: prefix_sums[elem.end] > prefix_sums[elem.first]


def _parse_pages(htmls: pa.Array) -> Iterator[Page]:
    return (parse((html.as_py() or b"").decode(errors="replace")) for html in htmls)


def _iter_sets(lists: pa.ListArray) -> Iterator[set[int]]:
    return (
        set(row.values.to_numpy().tolist()) if row.is_valid else set() for row in lists
    )
