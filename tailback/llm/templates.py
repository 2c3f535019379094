"""Extract the main text of web pages by removing each site's template (Bar-Yossef and Rajagopalan, 2002).

Element subtrees are hashed and counted per host, and recurring ones are removed. Frequency counts miss
boilerplate that occurs only once, such as a user comment or the menu on a host's only page, so elements
that the markup identifies as boilerplate are removed afterwards.
"""

from collections.abc import Callable, Iterable
from functools import partial
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    lower,
    regexp_extract,
    xxhash64,
)

from tailback.llm.html_outline import PROSE_TAGS, Element, Outline
from tailback.llm.tasks import materialize, map_text_column
from tailback.operators.groups import lookup_join

_HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
_PAGE = ["host", "html_hash"]
_EXTRACTED = "text string, n_template_blocks long"
# About 5 MB serialized and 50 MB in worker memory.
_MAX_BROADCAST_SUBTREES = 500_000


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    min_prose_pages: int = 5,
    min_prose_ratio: float = 0.8,
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and ``n_template_blocks`` (blocks removed by frequency).

    A subtree is part of the template if it occurs on at least ``min_pages`` pages of a host. Articles quote each
    other, so article-like subtrees must also occur on ``min_prose_pages`` pages and on ``min_prose_ratio`` of the
    host's pages. Pages with the same article count once, so duplicate articles are not mistaken for a template.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    by a blank line. Null, empty or textless HTML yields an empty string. Pages without a host have no
    template, and duplicate input rows each produce an output row.
    """
    keyed_pages = pages.select(
        "page_id",
        "url",
        "html",
        lower(regexp_extract("url", _HOST, 1)).alias("host"),
        xxhash64("html").alias("html_hash"),
    )
    summary = map_text_column(
        _summarize_pages, "article long, boxes array<long>, prose array<long>", "html"
    )
    summaries = (
        keyed_pages.filter(col("host") != "")
        .select(*_PAGE, summary.alias("found"))
        .select(*_PAGE, "found.*")
    )
    summaries = materialize(summaries, "subtrees")
    non_prose, prose = (
        summaries.select(
            *_PAGE,
            "article",
            lit(kind == "prose").alias("is_prose"),
            explode(kind).alias("subtree"),
        )
        for kind in ("boxes", "prose")
    )
    subtrees = non_prose.unionByName(prose)

    n_pages = col("n_pages")
    recurring = subtrees.groupBy("host", "subtree").agg(
        count_distinct("article").alias("n_pages")
    )
    hosts = summaries.groupBy("host").agg(count_distinct("article").alias("host_pages"))
    is_sitewide = (n_pages >= min_prose_pages) & (
        n_pages >= min_prose_ratio * col("host_pages")
    )
    recurring = lookup_join(
        recurring.filter(n_pages >= min_pages), hosts, ["host"]
    ).withColumn("pervasive", is_sitewide)
    recurring = materialize(
        recurring.select("host", "subtree", "pervasive"), "recurring"
    )
    can_broadcast = recurring.count() <= _MAX_BROADCAST_SUBTREES
    keyed_pages = (
        _remove_by_broadcast(keyed_pages, recurring)
        if can_broadcast
        else _remove_by_join(keyed_pages, recurring, subtrees)
    )
    return keyed_pages.select("page_id", "url", "found.*")


def _remove_by_broadcast(pages: DataFrame, recurring: DataFrame) -> DataFrame:
    """Remove templates by sending all recurring subtrees to every task, which avoids shuffling the pages."""
    table = recurring.select(
        col("subtree").bitwiseXOR(xxhash64("host")).alias("key"), "pervasive"
    ).toArrow()
    sitewide_by_key = dict(
        zip(table["key"].to_pylist(), table["pervasive"].to_pylist())
    )

    def get_template_digests(outline: Outline, host_hash: int) -> set[int]:
        non_prose, prose = _subtrees(outline)
        recurring_non_prose = {
            digest for digest in non_prose if digest ^ host_hash in sitewide_by_key
        }
        return recurring_non_prose | {
            digest for digest in prose if sitewide_by_key.get(digest ^ host_hash)
        }

    extracted = map_text_column(
        partial(_extract, get_template_digests), _EXTRACTED, "html", xxhash64("host")
    )
    return pages.withColumn("found", extracted)


def _remove_by_join(
    pages: DataFrame, recurring: DataFrame, subtrees: DataFrame
) -> DataFrame:
    """Remove templates by joining each page with the list of its own template subtrees."""
    template = lookup_join(subtrees, recurring, ["host", "subtree"]).filter(
        col("pervasive") | ~col("is_prose")
    )
    template = materialize(
        template.groupBy(*_PAGE).agg(collect_set("subtree").alias("template")),
        "templates",
    )
    extracted = map_text_column(
        partial(_extract, lambda _, digests: set(digests or ())),
        _EXTRACTED,
        "html",
        "template",
    )
    return lookup_join(pages, template, _PAGE, "left").withColumn("found", extracted)


def _summarize_pages(pages: pa.Array) -> pa.Array:
    """Return each page's article hash and its subtree digests from ``_subtrees``."""
    summaries = []
    for page in pages.to_pylist():
        outline = Outline(page or "")
        article_hash = xxhash.xxh3_64_intdigest(_main_text(outline, []).encode()) >> 1
        summaries.append((article_hash, *map(sorted, _subtrees(outline))))
    digests_type = pa.list_(pa.int64())
    return pa.array(
        summaries,
        pa.struct(
            {"article": pa.int64(), "boxes": digests_type, "prose": digests_type}
        ),
    )


def _subtrees(outline: Outline) -> tuple[set[int], set[int]]:
    """Split a page's subtree digests into non-prose and prose (article-like) sets."""
    sizes = _cumulative_prose_lengths(outline)
    non_prose = set()
    prose = set()
    for element in outline.elements:
        is_prose = (
            element.in_article
            or element.tag in PROSE_TAGS
            or _contains_most_prose(element, sizes)
        )
        (prose if is_prose else non_prose).add(element.digest)
    return non_prose - prose, prose


def _extract(
    template_of: Callable[..., set[int]], pages: pa.Array, hints: pa.Array
) -> pa.Array:
    """Extract each page's main text. ``template_of`` maps a page's outline and hint to the digests to remove."""
    results = []
    for page, hint in zip(pages.to_pylist(), hints.to_pylist()):
        outline = Outline(page or "")
        digests = template_of(outline, hint)
        template = [
            element for element in outline.elements if element.digest in digests
        ]
        results.append(
            (_main_text(outline, template), sum(_coverage_mask(outline, template)))
        )
    return pa.array(
        results, pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})
    )


def _main_text(outline: Outline, template: list[Element]) -> str:
    """Return the text without template or boilerplate elements, limited to the article if the page marks one."""
    sizes = _cumulative_prose_lengths(outline)
    # A form or a container named "with-sidebar" may wrap the entire article.
    boilerplate = [
        element
        for element in outline.elements
        if element.is_furniture
        and not (
            element.has_main
            or (element.has_title and _contains_most_prose(element, sizes))
        )
    ]
    removed = _coverage_mask(
        outline,
        template
        + [element for element in boilerplate if element.tag not in ("html", "body")],
    )
    blocks = [
        block for block, is_removed in zip(outline.blocks, removed) if not is_removed
    ]
    content_blocks = (
        [block for block in blocks if block.parent.in_article]
        or [block for block in blocks if block.parent.in_main]
        or [block for block in blocks if not block.is_links]
    )
    return "\n\n".join(block.text for block in content_blocks)


def _coverage_mask(outline: Outline, elements: Iterable[Element]) -> list[bool]:
    """Return a mask of the blocks contained in any of the given elements."""
    depth_deltas = [0] * (len(outline.blocks) + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _cumulative_prose_lengths(outline: Outline) -> list[int]:
    """Return prefix sums of block character counts, counting link blocks as 0. The last entry is the total."""
    return [
        0,
        *accumulate(
            0 if block.is_links else len(block.text) for block in outline.blocks
        ),
    ]


def _contains_most_prose(element: Element, sizes: list[int]) -> bool:
    return 2 * (sizes[element.end] - sizes[element.first]) > sizes[-1]
