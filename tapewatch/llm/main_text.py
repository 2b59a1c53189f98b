"""Extract the main text of web pages using text-to-tag ratios.

The method follows Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Each
line is scored by its text-to-tag ratio. The ratios are smoothed with a Gaussian kernel and split
into a low and a high cluster, and runs of high-ratio lines form the content regions.

Ratios alone would drop an article's headline and short paragraphs, and keep a text-heavy footer.
To avoid this, text in links or boilerplate markup is excluded from the ratios, and the
highest-scoring region is expanded to the boundaries of its containing element.
"""

from __future__ import annotations

from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from tapewatch.llm.html_lines import HEADING_TAGS, Element, Line, parse_html_lines
from tapewatch.llm.text import sanitize_utf8

# Score multiplier for text inside an `article` element, applied again under the page's headline.
_ARTICLE_BONUS = 4
_MENU_LINK_DENSITY = 0.6
_MENU_MIN_LINKS = 3


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace each page's `html` with its main `text` and that text's `n_chars`.

    The text is the article's blocks in page order, joined by blank lines. It is empty for null
    and boilerplate-only pages, and malformed HTML is parsed on a best-effort basis. All rows and
    other columns are preserved, but existing `text` or `n_chars` columns are overwritten. `sigma`
    is the standard deviation of the smoothing kernel, in lines.
    """
    if sigma <= 0:
        raise ValueError("sigma must be above 0")

    def extract_batch(batch: pa.Array) -> pa.Array:
        texts = (extract_page_text(page.as_py(), sigma) for page in batch)
        return pa.array(texts, pa.string(), size=len(batch))

    extracted = pages.withColumn(
        "text", arrow_udf(extract_batch, "string")(sanitize_utf8("html"))
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint")).drop("html")


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines = parse_html_lines(html)
    ratios = np.array([_text_to_tag_ratio(line) for line in lines])
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, sigma)
    is_content = (smoothed >= cluster_threshold(smoothed)) & (ratios > 0)
    is_content[ratios.argmax()] = True
    article_lines = _grow_region(lines, list(compress(lines, is_content)))
    return "\n\n".join(line.text for line in _remove_menus(article_lines))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the high cluster's minimum in the best 2-means split with one centroid fixed at 0."""
    descending = np.sort(values)[::-1]
    explained = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return descending[np.argmax(explained)]


def _content_chars(line: Line) -> float:
    if line.block.furniture:
        return 0.0
    return (
        len(line.text)
        * (1 - line.link_share)
        * (_ARTICLE_BONUS if line.block.article else 1)
    )


def _text_to_tag_ratio(line: Line) -> float:
    return _content_chars(line) / max(line.tags, 1)


def _find_container(line: Line) -> Element:
    """Return the line's article, falling back to its innermost multi-line container."""
    element = line.block.article or line.block.container
    while (
        element.parent and element.tag != "article" and element.end - element.first < 2
    ):
        element = element.parent.container
    return element


def _is_similar_sibling(left: Element, right: Element) -> bool:
    return (left.parent, left.tag, left.classes) == (
        right.parent,
        right.tag,
        right.classes,
    )


def _grow_region(lines: list[Line], content_lines: list[Line]) -> list[Line]:
    """Return the lines of the highest-scoring container and of similar siblings with content."""
    scores: Counter[Element] = Counter()
    for line in content_lines:
        scores[_find_container(line)] += _content_chars(line)

    def boosted_score(container: Element) -> float:
        leading_lines = lines[max(container.first - 1, 0) : container.first + 2]
        has_headline = any(
            line.block.tag == "h1" and not line.block.furniture
            for line in leading_lines
        )
        return scores[container] * (_ARTICLE_BONUS if has_headline else 1)

    best = max(scores, key=boosted_score)
    if best.tag == "article":
        # Exclude nested articles, which represent comments on the outer article.
        article_lines = (
            line for line in lines[best.first : best.end] if line.block.article is best
        )
        return [line for line in article_lines if not line.block.furniture]

    containers = [
        container for container in scores if _is_similar_sibling(container, best)
    ]
    first, end = containers[0].first, containers[-1].end
    if first and lines[first - 1].block.tag == "h1" != lines[first].block.tag:
        first -= 1
    region = [line for line in lines[first:end] if not line.block.furniture]
    return _trim_edge_containers(region, best)


def _trim_edge_containers(lines: list[Line], container: Element) -> list[Line]:
    """Drop leading and trailing lines whose containers differ from those of the body text."""
    body_containers = container, max(lines, key=_content_chars).block.container
    body_indices = [
        i
        for i, line in enumerate(lines)
        if line.block.tag == "h1"
        or any(
            _is_similar_sibling(line.block.container, other)
            for other in body_containers
        )
    ]
    return lines[body_indices[0] : body_indices[-1] + 1]


def _remove_menus(lines: list[Line]) -> list[Line]:
    """Drop runs of lines that have a high link density and contain several links."""

    def is_mostly_links(line: Line) -> bool:
        return (
            line.link_share >= _MENU_LINK_DENSITY and line.block.tag not in HEADING_TAGS
        )

    runs = [
        (mostly_links, list(run))
        for mostly_links, run in groupby(lines, is_mostly_links)
    ]
    return [
        line
        for mostly_links, run in runs
        if not mostly_links or sum(line.links for line in run) < _MENU_MIN_LINKS
        for line in run
    ]
