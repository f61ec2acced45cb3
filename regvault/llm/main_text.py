"""Extract the main text of web pages using text-to-tag ratios.

Prose has few tags for its length, while boilerplate has many (Weninger, Hsu and Han, "CETR:
content extraction via tag ratios", 2010). The ratio is computed per line, treating links and text
marked as boilerplate as markup. Gaussian smoothing preserves short lines surrounded by prose, and
a threshold splits the ratios into two clusters. The dense lines then determine which container is
the article, which gives the extracted region clear boundaries.
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regvault.llm.arrays import sizes_to_offsets, apply_text_udf
from regvault.llm.page_lines import HEADING_TAGS, Element, Page

SIGMA = 1.0

# Score multiplier for candidate containers that follow a headline or are marked as an article.
_LANDMARK_WEIGHT = 4


def extract_main_text(
    pages: DataFrame,
    keep_cols: Sequence[str] = ("page_id", "url"),
    sigma: float = SIGMA,
) -> DataFrame:
    """Extract the main `text` and its `n_chars` from each page's `html`, retaining `keep_cols`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. `sigma` is the smoothing width, in lines.

    Pages are never truncated, and malformed HTML is parsed on a best-effort basis. Null, empty and
    boilerplate-only pages produce an empty string. Each input row produces one output row,
    including duplicates and null ids; other columns are ignored. No shuffle is required.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, sigma) for html in htmls.to_pylist()], pa.string()
        )

    extracted = pages.select(
        *keep_cols, apply_text_udf(extract_batch, "string", "html").alias("text")
    )
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def extract_page_text(html: str, sigma: float = SIGMA) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    n_chars = np.array([len(line.text) for line in page.lines], int)
    n_non_link_chars = n_chars - np.array(
        [line.n_link_chars for line in page.lines], int
    )
    is_boilerplate = _find_boilerplate_lines(page, n_non_link_chars)
    if not (n_content_chars := n_non_link_chars * ~is_boilerplate).any():
        return ""
    ratios = np.log1p(n_content_chars / [max(line.n_tags, 1) for line in page.lines])
    # Only let smoothing raise a line's density, so isolated paragraphs are not penalized.
    density = np.maximum(ratios, gaussian_smooth(ratios, sigma))
    is_dense = density >= threshold(density, n_chars)
    start, end = _find_article_range(page, n_content_chars * is_dense, n_content_chars)
    cum_text_minus_links = sizes_to_offsets(2 * n_non_link_chars - n_chars)

    def is_content(idx: int, element: Element) -> bool:
        container = element.area
        is_nested = (
            container.tag != "td" and container.end - container.first < end - start
        )
        is_link_heavy = (
            is_nested
            and cum_text_minus_links[container.end]
            < cum_text_minus_links[container.first]
        )
        is_text = is_dense[idx] or n_content_chars[idx] or element.tag in HEADING_TAGS
        return is_text and not is_link_heavy and not is_boilerplate[idx]

    lines = enumerate(page.lines[start:end], start)
    return "\n".join(line.text for idx, line in lines if is_content(idx, line.element))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average, renormalized at the array boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * np.square(np.arange(-radius, radius + 1) / sigma))
    center = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[center]
        / np.convolve(np.ones(len(values)), kernel)[center]
    )


def threshold(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted 2-means cutoff. One centroid is fixed at zero, as all lines may be content."""
    order = np.argsort(-values)
    cum_sums = np.cumsum((values * weights)[order])
    cum_weights = np.cumsum(weights[order])
    best_split = np.argmax(cum_sums * cum_sums / cum_weights)
    return cum_sums[best_split] / cum_weights[best_split] / 2


def _find_boilerplate_lines(page: Page, n_non_link_chars: np.ndarray) -> np.ndarray:
    """Flag lines in boilerplate elements, and non-headline lines outside a declared main area.

    An element that contains a landmark and is either an article or most of the page is treated as
    a wrapper, even if it is marked as boilerplate.
    """
    cum_chars = sizes_to_offsets(n_non_link_chars)
    landmarks = [elem for elem in page.landmarks if elem.first < elem.end]
    cum_landmark_lines = sizes_to_offsets(_line_coverage_mask(page, landmarks))

    def is_wrapper(element: Element) -> bool:
        has_most_text = (
            2 * (cum_chars[element.end] - cum_chars[element.first]) > cum_chars[-1]
        )
        has_landmark = (
            cum_landmark_lines[element.end] > cum_landmark_lines[element.first]
        )
        return (
            has_landmark
            and element.tag != "header"
            and (has_most_text or element.tag == "article")
        )

    is_boilerplate = _line_coverage_mask(
        page, [elem for elem in page.furniture if not is_wrapper(elem)]
    )
    main_containers = [elem.article if elem.tag == "h1" else elem for elem in landmarks]
    is_main = _line_coverage_mask(page, filter(None, main_containers))
    if n_non_link_chars[is_main & ~is_boilerplate].any():
        is_boilerplate |= ~is_main & ~_line_coverage_mask(page, landmarks)
    return is_boilerplate


def _line_coverage_mask(page: Page, elements: Iterable[Element]) -> np.ndarray:
    """Return a boolean mask of the lines contained in any of `elements`."""
    depth_deltas = np.zeros(len(page.lines) + 1, int)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _find_article_range(
    page: Page, weights: np.ndarray, n_content_chars: np.ndarray
) -> tuple[int, int]:
    """Return the line range [start, end) of the container whose dense lines score highest.

    Siblings with the same tag and classes are scored as a group. After a headline they are treated
    as sections and their weights are summed; elsewhere they may be user comments, so only the
    maximum counts.
    """
    group_weights = defaultdict(Counter)
    spans = {}
    headline_by_group = {}
    headline_idx, follows_lead = None, False
    for idx, line in enumerate(page.lines):
        container = line.element.article or _get_container(line.element)
        is_groupable = (
            container.classes
            or container.tag == "section"
            or container.end - container.first == 1
        )
        group_key = (
            (container.parent, container.tag, container.classes)
            if is_groupable and not container.article
            else container
        )
        spans[group_key] = spans.get(group_key, (idx,))[0], idx + 1
        group_weights[group_key][container] += int(weights[idx]) * (
            _LANDMARK_WEIGHT if container.article else 1
        )
        if line.element.tag == "h1" and n_content_chars[idx]:
            headline_idx = idx
        elif headline_idx is not None and (weights[idx] or follows_lead):
            headline_by_group.setdefault(group_key, headline_idx)
            # If the lead paragraph shares the headline's container, credit the next group as well.
            follows_lead = (
                container.first <= headline_idx == idx - 1 == container.end - 2
            )
            headline_idx = headline_idx if follows_lead else None

    def score_group(group_key: Hashable) -> int:
        scores = group_weights[group_key].values()
        return (
            _LANDMARK_WEIGHT * sum(scores)
            if group_key in headline_by_group
            else max(scores)
        )

    start, end = spans[best_group := max(group_weights, key=score_group)]
    return min(start, headline_by_group.get(best_group, start)), end


def _get_container(element: Element) -> Element:
    """Return a line's container, treating a div or td with one line of bare text as a paragraph."""
    container = element.area
    is_paragraph = (
        container is element
        and container.end - container.first == 1
        and container.tag in ("div", "td")
    )
    return container.parent.area if is_paragraph else container
