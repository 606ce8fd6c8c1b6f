"""Extract the article text from a single page, given the subtrees that recur across its site."""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping

from whalewake.llm.html_tree import HEADINGS, PROSE_TAGS, Element, Page, Role

TEMPLATE_SHARE = 0.2
CONTENT_SHARE = 0.8

# Link density above which a container is treated as a menu.
_MENU_LINK_SHARE = 0.75
# Minimum fraction of a page's remaining text needed to qualify as its article.
_ARTICLE_SHARE = 0.2
# Tags that count toward the surrounding body text. Tables count too, unless they contain
# paragraphs, which marks them as layout tables.
_TABLE_TAGS = frozenset("table thead tbody tfoot tr td".split())
_BODY_TEXT_TAGS = PROSE_TAGS - _TABLE_TAGS | {"section", "ul", "ol", "dl", "figure"}


def main_text(
    page: Page,
    frequencies: Mapping[int, float],
    template_share: float = TEMPLATE_SHARE,
    content_share: float = CONTENT_SHARE,
) -> str:
    """Extract the article text; ``frequencies`` has each recurring hash's share of site pages."""
    removed = _find_boilerplate(page)
    if site_template := {
        key: share for key, share in frequencies.items() if share >= template_share
    }:
        removed |= _find_template_subtrees(page, removed, site_template, content_share)
    if frequencies:
        removed |= _find_section_template_blocks(page, removed, frequencies)
    removed |= _find_menus(page, removed)
    article = _find_article(page, removed)
    if not article.parent:
        removed |= _find_peripheral_blocks(page, removed)

    text_runs, position = [], article.start
    for element in page.elements:
        if (
            element in removed
            and position <= element.start
            and element.end <= article.end
        ):
            text_runs += page.runs[position : element.start]
            position = element.end
    text_runs += page.runs[position : article.end]
    return " ".join("".join(text_runs).split())


def _find_boilerplate(page: Page) -> set[Element]:
    """Find elements marked up as boilerplate, except those that wrap the whole article.

    By HTML convention, a nested article is a comment on the outer one. The headline is preserved
    when an article's own header is removed.
    """
    articles = {e for e in page.elements if e.role is Role.ARTICLE}
    in_article = _with_descendants(page, articles)
    boilerplate = {e for e in page.elements if e.role is Role.FURNITURE}
    boilerplate |= {e for e in articles if e.parent in in_article}
    boilerplate -= _find_wrappers(page)

    headline = next(
        (e for e in page.elements if e.tag == "h1" and e in in_article), None
    )
    headline_path = _with_ancestors([headline])
    if headers := {e for e in headline_path & boilerplate if e.parent in articles}:
        header_boilerplate = _with_descendants(page, headers) - headline_path
        return (boilerplate - headers) | header_boilerplate
    return boilerplate


def _find_wrappers(page: Page) -> set[Element]:
    """Find elements that wrap the main element, or a headline, most paragraphs and any article."""
    paragraph_chars = _subtree_totals(
        page, {e: e.own_chars for e in page.elements if e.tag == "p"}
    )
    half_chars = paragraph_chars[page.elements[0]] / 2
    wrappers = {
        e
        for e in _headlines_with_ancestors(page.elements)
        if paragraph_chars[e] > half_chars
    }
    if article_paths := _with_ancestors(e for e in page.elements if e.tag == "article"):
        wrappers &= article_paths
    else:
        wrappers = {e for e in wrappers if e.tag != "header"}
    return wrappers | _with_ancestors(e for e in page.elements if e.role is Role.MAIN)


def _find_template_subtrees(
    page: Page,
    removed: set[Element],
    frequencies: Mapping[int, float],
    content_share: float,
) -> set[Element]:
    """Find recurring subtrees. An article that recurs in full is a duplicate and is kept intact."""
    chars = _subtree_text_lengths(page, removed)
    half_chars = chars[page.elements[0]] / 2
    articles = {e for e in page.elements if e.role is Role.ARTICLE}
    in_article = _with_descendants(page, articles)
    duplicates = {
        e for e in articles if e.subtree_hash in frequencies and chars[e] > half_chars
    }

    def is_template(element: Element) -> bool:
        is_content_like = (
            element.tag in PROSE_TAGS
            or element in in_article
            or chars[element] > half_chars
        )
        return not is_content_like or frequencies[element.subtree_hash] >= content_share

    recurring = [e for e in page.elements if e.subtree_hash in frequencies]
    protected = duplicates | {e for e in recurring if not is_template(e)}
    return (
        set(recurring)
        - _with_descendants(page, protected)
        - _with_ancestors(duplicates)
    )


def _find_section_template_blocks(
    page: Page, removed: set[Element], recurring_hashes: Collection[int]
) -> set[Element]:
    """Find recurring blocks outside the container of the page's headline and unique text.

    Their position suggests boilerplate, so they only need to recur in one section of the site.
    Possible article continuations are kept: adjacent body text and blocks with the same structure.
    """
    root = page.elements[0]
    chars = _subtree_text_lengths(page, removed)
    unique_elements = (
        e
        for e in page.elements
        if e.subtree_hash not in recurring_hashes or e.tag in ("h1", "h2")
    )
    unique_chars = _subtree_totals(
        page, {e: e.own_chars for e in unique_elements if chars[e]}
    )
    if not unique_chars[root]:
        return set()
    text_tags = _BODY_TEXT_TAGS | _TABLE_TAGS
    container = next(
        e for e in reversed(page.elements) if unique_chars[e] == unique_chars[root]
    )
    while container.parent and (container.own_chars or container.tag in text_tags):
        container = container.parent
    container_path = _with_ancestors([container])
    signatures = {(e.parent, e.tag, e.attributes) for e in container_path}
    with_paragraphs = _with_ancestors(e for e in page.elements if e.tag == "p")

    def is_content(element: Element) -> bool:
        if element in container_path:
            return element is container or element.role is Role.ARTICLE
        matches_signature = (
            element.parent,
            element.tag,
            element.attributes,
        ) in signatures
        return (
            element.role in (Role.ARTICLE, Role.MAIN)
            or chars[element] > chars[root] / 2
            or (element.parent in container_path and element.tag in text_tags)
            or (matches_signature and element in with_paragraphs)
        )

    content = set(filter(is_content, page.elements))
    protected = _with_descendants(page, content) | _with_ancestors(content)
    return {e for e in page.elements if e.subtree_hash in recurring_hashes} - protected


def _find_menus(page: Page, removed: set[Element]) -> set[Element]:
    """Find the innermost containers with several links that make up most of the remaining text."""
    menus, child_totals = set(), {}
    for element in reversed(page.elements[1:]):
        chars, link_chars, n_links = child_totals.get(element, (0, 0, 0))
        chars += element.own_chars
        link_chars += element.own_link_chars
        n_links += element.own_links
        is_container = element.tag not in PROSE_TAGS and element.role is Role.PLAIN
        if is_container and n_links > 1 and link_chars > _MENU_LINK_SHARE * chars:
            menus.add(element)
        elif element not in removed:
            acc = child_totals.get(element.parent, (0, 0, 0))
            child_totals[element.parent] = (
                acc[0] + chars,
                acc[1] + link_chars,
                acc[2] + n_links,
            )
    return menus


def _find_article(page: Page, removed: set[Element]) -> Element:
    """Return the element containing the main text, or the root if no candidate qualifies.

    Prefer the best element marked up as an article. Otherwise use the smallest container with
    enough non-heading text that either contains the headline or is marked up as the main element.
    Fall back to the container with the most body text.
    """
    excluded = _with_descendants(page, removed)
    remaining = [e for e in page.elements if e not in excluded]
    chars = _subtree_text_lengths(page, removed)
    min_chars = _ARTICLE_SHARE * chars[page.elements[0]]
    # An h1 made up entirely of link text is usually the site name.
    with_headline = _headlines_with_ancestors(
        e for e in remaining if not 0 < e.own_chars == e.own_link_chars
    )

    declared_articles = [e for e in remaining if e.role is Role.ARTICLE]
    if articles := [
        e for e in declared_articles if e in with_headline or chars[e] >= min_chars
    ]:
        return max(articles, key=lambda e: (e in with_headline, chars[e]))
    body_chars = _subtree_totals(
        page, {e: e.own_chars for e in remaining if e.tag not in HEADINGS}
    )
    containers = [
        e
        for e in reversed(remaining[1:])
        if (e in with_headline or e.role is Role.MAIN)
        and body_chars[e] >= max(min_chars, 1)
    ]
    return (
        min(containers, key=chars.get)
        if containers
        else _find_densest_container(remaining, min_chars)
    )


def _find_densest_container(elements: list[Element], min_chars: float) -> Element:
    """Return the container with the most body text, or the root if that is below ``min_chars``.

    Body text is a container's direct text plus that of its paragraphs, lists and sections. If the
    best container is one of a series of siblings with the same structure, their parent is used.
    The parent is also used if it has a heading or paragraphs that the container lacks, or if all
    it adds is lead paragraphs before the container.
    """
    with_paragraphs = {e.parent for e in elements if e.tag == "p"}
    layout_elements = _with_ancestors(with_paragraphs)
    body_chars = Counter({e: e.own_chars for e in elements})
    for element in reversed(elements[1:]):
        if element.tag in _BODY_TEXT_TAGS or (
            element.tag in _TABLE_TAGS and element not in layout_elements
        ):
            body_chars[element.parent] += body_chars[element]

    def get_signature(element: Element) -> tuple:
        return (
            element.parent,
            element.tag,
            element.attributes,
            element in with_paragraphs,
        )

    densest = max(elements, key=body_chars.get)
    series_chars = [
        body_chars[e] for e in elements if get_signature(e) == get_signature(densest)
    ]
    # Two attribute-less blocks of very different sizes are more likely a banner and an article.
    is_series = (
        len(series_chars) > 2
        or densest.attributes
        or min(series_chars) > max(series_chars) / 5
    )
    if densest.tag == "div" and len(series_chars) > 1 and is_series:
        densest = densest.parent
    if sum(series_chars) < min_chars:
        return elements[0]
    with_headings = {e.parent for e in elements if e.tag in HEADINGS}
    only_in_parent = (
        densest not in group and densest.parent in group
        for group in (with_headings, with_paragraphs)
    )
    siblings = [e for e in elements if e.parent is densest.parent and e is not densest]
    has_lead = siblings and all(
        e.tag == "p" and e.start < densest.start for e in siblings
    )
    use_parent = any(only_in_parent) or (has_lead and densest.parent is not elements[0])
    return densest.parent if use_parent else densest


def _find_peripheral_blocks(page: Page, removed: set[Element]) -> set[Element]:
    """Find the leading and trailing divs on a page whose paragraphs are at the top level."""
    top_level = [
        e for e in page.elements if e.parent is page.elements[0] and e not in removed
    ]
    if not any(e.tag == "p" for e in top_level):
        return set()
    content_indices = [i for i, e in enumerate(top_level) if e.tag != "div"]
    chars = _subtree_text_lengths(page, removed)
    peripheral = {
        *top_level[: content_indices[0]],
        *top_level[content_indices[-1] + 1 :],
    }
    return (
        peripheral
        if sum(chars[e] for e in peripheral) < chars[page.elements[0]] / 2
        else set()
    )


def _subtree_text_lengths(page: Page, removed: Collection[Element]) -> Counter[Element]:
    """Count the characters in each subtree, excluding whitespace and removed elements."""
    excluded = _with_descendants(page, removed)
    return _subtree_totals(
        page, {e: e.own_chars for e in page.elements if e not in excluded}
    )


def _subtree_totals(page: Page, values: Mapping[Element, int]) -> Counter[Element]:
    """Sum per-element values over each subtree."""
    totals = Counter(values)
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _headlines_with_ancestors(elements: Iterable[Element]) -> set[Element]:
    return _with_ancestors(e for e in elements if e.tag == "h1")


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    result = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result


def _with_descendants(page: Page, elements: Collection[Element]) -> set[Element]:
    result = set(elements)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result
