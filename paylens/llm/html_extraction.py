"""Extract the main text of web pages using text-to-tag ratios.

Body text has many characters per tag, while boilerplate has few. Each line's ratio is smoothed with a Gaussian
kernel, and a threshold splits the lines into a dense and a sparse cluster. The dense lines identify the article's
main container, and any other dense runs that continue the article are added. Runs are bounded by containers, which
are kept whole so that headings and short paragraphs are not lost.

Text-heavy boilerplate, such as comments and notices, is as dense as an article, so its text is excluded wherever
the markup identifies it as boilerplate.
"""

import re
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from paylens.llm.batches import lengths_to_offsets, make_text_udf
from paylens.llm.html_lines import (
    CONTAINER_TAGS,
    HEADINGS,
    TEXT_BLOCK_TAGS,
    Element,
    Line,
    is_hidden,
    parse_lines,
)

SMOOTHING_SIGMA = 1.0
MAX_LINK_DENSITY = 0.5
# Extra text a parent container must add, as a fraction of the inner container's text, to be selected instead.
MIN_EXPANSION_GAIN = 0.25
# Container scoring: the weight of text on sparse lines, and the multiplier for a headline or an article tag.
SPARSE_WEIGHT = 0.25
LANDMARK_WEIGHT = 4
PAGE_TAGS = ("html", "body")

# Tags, ARIA roles and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu menus breadcrumb breadcrumbs crumbs pagination pager toolbar topbar masthead header
    footer foot sidebar side aside rail widget widgets related recommended trending popular teaser tags byline meta
    ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice
    alert popup modal overlay disclaimer legal copyright newsletter subscribe signup login search share sharing social
    comment comments reply replies discussion responses""".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe an element without identifying its role.
MODIFIER_KEYWORDS = frozenset("has with without no is tag category".split())
ARTICLE_KEYWORDS = frozenset("article post entry story".split())
# Class or id keywords for an article's introductory sections, and for all of its sections.
INTRO_KEYWORDS = frozenset(
    "lead lede intro introduction standfirst summary abstract".split()
)
SECTION_KEYWORDS = INTRO_KEYWORDS | frozenset(
    "text body content section chapter part continued conclusion".split()
)
COPYRIGHT_PATTERN = re.compile(r"©|copyright\s+(?:©|\(c\)|\d{4})", re.IGNORECASE)
# Headings that introduce a comment section or links to other pages.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"\W*\d*\s*(?:(?:reader )?comments?|replies|responses|leave a (?:comment|reply)|kommentare|commentaires|comentarios"
    r"|(?:related|popular|recent) (?:posts|articles|stories)|you (?:may|might) also like|advertisement)[\W\d]*",
    re.IGNORECASE,
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def extract_main_text(
    pages_df: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Apply ``main_text`` to each full HTML page and store the result in ``text_col``, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a best-effort
    basis. Duplicate rows and all other columns are preserved.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page or "") for page in pages.to_pylist()], pa.string()
        )

    return pages_df.withColumn(
        text_col, make_text_udf(extract_batch, pa.string())(make_valid_utf8(html_col))
    )


def main_text(html: str) -> str:
    """Return the article text in document order, with HTML entities decoded and whitespace collapsed."""
    lines, elements = parse_lines(html)
    char_counts = np.array(
        [len(line.text) - line.link_chars for line in lines], np.int64
    )
    is_boilerplate = _flag_boilerplate_lines(lines, elements, char_counts)
    char_counts[is_boilerplate] = 0
    if not char_counts.any():
        return ""

    ratios = gaussian_smooth(
        char_counts / np.maximum([line.tags for line in lines], 1), SMOOTHING_SIGMA
    )
    # Use a log scale so one very long paragraph cannot push all ordinary ones into the sparse cluster.
    is_dense = np.log1p(ratios) > cluster_threshold(np.log1p(ratios))
    main_container, is_content = _find_main_container(
        lines, elements, char_counts, is_dense
    )
    is_content = _include_continuations(
        main_container,
        is_content,
        lines,
        elements,
        char_counts * is_dense,
        is_boilerplate,
    )
    return " ".join(
        line.text
        for line, keep in zip(lines, is_content & ~is_boilerplate)
        if keep and not _is_link_list_item(line)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the 2-means cluster boundary, with one centroid fixed at zero so text-only pages are kept in full."""
    threshold = 0.0
    while (next_threshold := values[values > threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _is_link_list_item(line: Line) -> bool:
    """Return whether a line is a link list item. Headings and sentences can legitimately be mostly link text."""
    if line.block.tag in HEADINGS:
        return False
    return line.link_chars > len(line.text) * (
        0.9 if line.block.tag == "p" else MAX_LINK_DENSITY
    )


def _has_name_keyword(element: Element, keywords: frozenset[str]) -> bool:
    names = f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}".split()
    for words in (
        [word.lower() for word in NAME_TOKEN_PATTERN.findall(name)] for name in names
    ):
        if MODIFIER_KEYWORDS.isdisjoint(words) and not keywords.isdisjoint(words):
            return True
    return False


def _is_boilerplate_heading(line: Line) -> bool:
    return line.block.tag in HEADINGS - {"h1"} and bool(
        BOILERPLATE_HEADING_PATTERN.fullmatch(line.text)
    )


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _flag_boilerplate_lines(
    lines: list[Line], elements: list[Element], char_counts: np.ndarray
) -> np.ndarray:
    """Flag lines marked up as boilerplate, ignoring markers on wrappers that hold the title and most of the text."""
    char_offsets = lengths_to_offsets(char_counts)
    title_offsets = lengths_to_offsets([line.block.tag == "h1" for line in lines])
    is_boilerplate = np.zeros(len(lines), bool)
    article_elements = set()
    headers = []
    flagged_end = 0
    for element in elements:
        if (
            _is_article(element)
            or _is_main(element)
            or element.parent in article_elements
        ):
            article_elements.add(element)
        if (
            element.end <= max(flagged_end, element.first)
            or element.tag in (*PAGE_TAGS, *HEADINGS)
            or _is_main(element)
        ):
            continue
        is_marked = (
            element.tag in BOILERPLATE_TAGS
            or element.attributes.get("role") in BOILERPLATE_ROLES
        )
        first_line = lines[element.first]
        is_marked |= first_line.block.parent is element and _is_boilerplate_heading(
            first_line
        )
        if not (
            is_marked
            or is_hidden(element.attributes)
            or _has_name_keyword(element, BOILERPLATE_KEYWORDS)
        ):
            continue
        has_title = title_offsets[element.end] > title_offsets[element.first]
        is_wrapper = (
            has_title
            and 2 * (char_offsets[element.end] - char_offsets[element.first])
            > char_offsets[-1]
        )
        if element.tag == "header" or not is_wrapper:
            is_boilerplate[element.first : element.end], flagged_end = True, element.end
            if (has_title or element.tag == "header") and (
                element in article_elements
                or _has_name_keyword(element, ARTICLE_KEYWORDS)
            ):
                headers.append(element)
    # Keep the headings in an article's own header, since the title is part of the main text.
    for header in headers:
        for idx in range(header.first, header.end):
            is_boilerplate[idx] = lines[idx].block.tag not in HEADINGS
    return is_boilerplate


def _find_main_container(
    lines: list[Line],
    elements: list[Element],
    char_counts: np.ndarray,
    is_dense: np.ndarray,
) -> tuple[Element, np.ndarray]:
    """Select the main container by weighted text length and return it with a mask of its content and title lines."""
    nearest_container = {}
    nearest_article = {None: None}
    for element in elements:
        nearest_container[element] = (
            element
            if element.tag in CONTAINER_TAGS
            else nearest_container[element.parent]
        )
        nearest_article[element] = (
            element if _is_article(element) else nearest_article[element.parent]
        )
    scores = Counter()
    titled_containers = set()
    is_after_title = False
    for line, weight in zip(
        lines, (char_counts * np.where(is_dense, 1, SPARSE_WEIGHT)).tolist()
    ):
        if weight:
            container = nearest_article[line.block] or nearest_container[line.block]
            scores[container] += weight
            titled_containers.update([container] if is_after_title else [])
            is_after_title = line.block.tag == "h1"
    best_container = max(
        scores,
        key=lambda node: scores[node]
        * LANDMARK_WEIGHT
        ** ((node in titled_containers) + (node is nearest_article[node])),
    )
    intro_containers = {
        nearest_container[line.block]
        for line in compress(lines[: best_container.first], char_counts)
        if line.block.tag == "p"
    }
    region = _expand_region(
        best_container,
        elements,
        lengths_to_offsets(char_counts * is_dense),
        intro_containers,
    )

    is_content = np.zeros(len(lines), bool)
    is_content[region.first : region.end] = True
    if region.tag in PAGE_TAGS:
        # The article has no container, so use the page's top-level text blocks and the dense lines between them.
        is_top_level = np.array(
            [nearest_container[line.block] is region for line in lines]
        ) & (char_counts > 0)
        is_content &= is_top_level & (
            is_dense | [line.block.tag in TEXT_BLOCK_TAGS for line in lines]
        )
        first, last = np.flatnonzero(is_content if is_content.any() else is_top_level)[
            [0, -1]
        ]
        is_content[first : last + 1] = (is_top_level | is_dense)[first : last + 1]
    elif not any(line.block.tag == "h1" for line in lines[region.first : region.end]):
        for idx in range(max(0, region.first - 3), region.first):
            is_content[idx] = lines[idx].block.tag == "h1" and not lines[idx].link_chars
    return region, is_content


def _include_continuations(
    main_container: Element,
    is_content: np.ndarray,
    lines: list[Line],
    elements: list[Element],
    dense_chars: np.ndarray,
    is_boilerplate: np.ndarray,
) -> np.ndarray:
    """Return ``is_content`` extended with the dense runs that continue the article and the sparse runs between them.

    A run is the text of a sibling of the main container or of one of its ancestors. Link lists, other table columns
    and copyright notices never count as continuations. A run before the title, or next to a container that holds a
    complete article, must be marked up as another section of that article.
    """
    child_on_path = {main_container: None}
    article_ancestors = set()
    child = main_container
    while child.parent:
        child_on_path[child.parent] = child
        if _is_article(child) or _is_main(child) or child in article_ancestors:
            article_ancestors.add(child.parent)
        child = child.parent
    run_roots = {}
    for element in elements:
        run_roots[element] = (
            element
            if element in child_on_path or element.parent in child_on_path
            else run_roots[element.parent]
        )

    content_indices = np.flatnonzero(is_content & ~is_boilerplate).tolist()
    other_indices = np.flatnonzero(~is_content & ~is_boilerplate).tolist()
    preceding_indices = [
        idx
        for idx in reversed(other_indices)
        if idx < content_indices[0] and not lines[idx].link_chars
    ]
    title_idx = next(
        (
            idx
            for idx in content_indices + preceding_indices
            if lines[idx].block.tag == "h1"
        ),
        -1,
    )
    dense_offsets = lengths_to_offsets(dense_chars)
    is_selected = is_content.copy()
    is_eligible = np.zeros(len(lines), bool)
    for run_root, indices in groupby(
        other_indices, lambda idx: run_roots[lines[idx].block]
    ):
        run, ancestor = list(indices), (
            run_root if run_root in child_on_path else run_root.parent
        )
        sibling = child_on_path[ancestor]
        link_flags = [_is_link_list_item(lines[idx]) for idx in run]
        n_dense_chars = sum(
            dense_chars[idx]
            for idx in run
            if not COPYRIGHT_PATTERN.match(lines[idx].text)
        )
        is_link_list = 2 * sum(link_flags) >= len(run) and not (
            n_dense_chars and _is_section(run_root, SECTION_KEYWORDS)
        )
        if is_link_list or (run_root.tag == "td" and run_root is not ancestor):
            continue
        is_full_article = (
            sibling
            and sibling.first <= title_idx < sibling.end
            and not _is_section(sibling, INTRO_KEYWORDS)
        )
        follows_title = 0 <= title_idx <= run[-1] < content_indices[-1]
        if not follows_title and (
            run[-1] < title_idx or is_full_article or ancestor in article_ancestors
        ):
            is_named_section = (
                _is_section(run_root, SECTION_KEYWORDS)
                and ancestor not in article_ancestors
                and run[0] > title_idx
            )
            is_long = sibling and n_dense_chars > MIN_EXPANSION_GAIN * (
                dense_offsets[sibling.end] - dense_offsets[sibling.first]
            )
            if not (
                is_named_section
                or (sibling and _are_similar_siblings(run_root, sibling, is_long))
            ):
                continue
        is_eligible[run], is_selected[run] = True, n_dense_chars > 0 or title_idx in run
    first, last = np.flatnonzero(is_selected)[[0, -1]]
    is_selected[first:last] |= is_eligible[first:last]
    return is_selected


def _is_section(element: Element, keywords: frozenset[str]) -> bool:
    return element.tag == "section" or _has_name_keyword(element, keywords)


def _are_similar_siblings(element: Element, sibling: Element, is_long: bool) -> bool:
    """Return whether two siblings belong to one article. Classless containers all look alike, so length decides."""
    if element.tag != sibling.tag or element.attributes.get(
        "class"
    ) != sibling.attributes.get("class"):
        return False
    if (
        element.tag == "section"
        or _is_article(element)
        or element.attributes.get("class")
    ):
        return True
    return is_long and element.attributes == sibling.attributes


def _expand_region(
    region: Element,
    elements: list[Element],
    dense_offsets: np.ndarray,
    intro_containers: set[Element],
) -> Element:
    """Expand ``region`` to the ancestor that also contains the rest of the article: similar sibling containers, or
    the ancestor's own preceding paragraphs. ``intro_containers`` holds the containers that have such paragraphs.
    """

    def get_sibling_key(element: Element) -> tuple:
        attr_values = [
            element.attributes.get(name)
            for name in (["class"] if element.tag == "section" else ["class", "id"])
        ]
        return element.parent, element.tag, *attr_values

    def count_dense_chars(element: Element) -> int:
        return dense_offsets[element.end] - dense_offsets[element.first]

    dense_chars_by_key = Counter()
    for element in elements:
        dense_chars_by_key[get_sibling_key(element)] += count_dense_chars(element)
    node = region
    while not _is_article(node) and node.parent and node.parent.tag not in PAGE_TAGS:
        parent = node.parent
        sibling_chars = dense_chars_by_key[get_sibling_key(node)] - count_dense_chars(
            node
        )
        is_named_section = node.tag == "section" or node.attributes.get("class")
        has_similar_siblings = node.tag != "td" and sibling_chars > (
            0 if is_named_section else MIN_EXPANSION_GAIN * count_dense_chars(node)
        )
        if has_similar_siblings or parent in intro_containers or _is_main(parent):
            region = parent
        elif count_dense_chars(parent) > count_dense_chars(node):
            break
        node = parent
    return region
