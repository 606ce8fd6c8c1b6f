"""Extract the main text of web pages by removing each site's template.

The first pass hashes every element subtree, and Spark counts the hashes per host. The second pass
removes subtrees that recur on many of the host's pages. Counting cannot detect boilerplate that
varies between pages, such as ads and reader comments, or anything on a host with only a page or
two. Those cases are detected by markup and position; see :mod:`whalewake.llm.html_article`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewake.llm.html_article import CONTENT_SHARE, TEMPLATE_SHARE, main_text
from whalewake.llm.html_tree import Page
from whalewake.llm.sites import url_host, with_recurring_parts
from whalewake.llm.texts import text_or_empty, use_small_batches
from whalewake.runtime import unique_column_name

SECTION_SHARE = 0.01
MIN_PAGES = 3


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    template_share: float = TEMPLATE_SHARE,
    content_share: float = CONTENT_SHARE,
    min_pages: int = MIN_PAGES,
    section_share: float = SECTION_SHARE,
) -> DataFrame:
    """Add ``text``, each page's article as one line, and ``n_chars``, its length in code points.

    A subtree belongs to the template if it appears on at least ``min_pages`` pages and on a minimum
    fraction of its host's pages. Outside the page's unique text, that threshold is
    ``section_share``, since each section of a site has its own menus and footers. Within that text
    it is ``template_share``. Content-like subtrees, such as paragraphs or anything inside an
    ``<article>``, must reach ``content_share``, since articles also quote each other. Duplicate
    pages are counted once, and pages without a host are grouped as one site.

    Character references are decoded, and whitespace within and between blocks is collapsed to one
    space. A null, empty or boilerplate-only page produces an empty string. No rows are dropped.
    """
    use_small_batches(pages.sparkSession)

    @F.arrow_udf("array<long>")
    def hash_subtrees(markup: pa.Array) -> pa.Array:
        hashes = [Page(page_html).subtree_hashes() for page_html in markup.to_pylist()]
        return pa.array(hashes, pa.list_(pa.int64()))

    @F.arrow_udf("string")
    def extract_texts(markup: pa.Array, templates: pa.Array) -> pa.Array:
        texts = [
            main_text(
                page,
                _subtree_frequencies(page, template),
                template_share,
                content_share,
            )
            for page, template in zip(
                map(Page, markup.to_pylist()), templates, strict=True
            )
        ]
        return pa.array(texts, pa.string())

    markup = text_or_empty(html)
    template_col = unique_column_name(pages, "_template")
    hashes = hash_subtrees(markup)
    min_share = min(section_share, template_share)
    return (
        with_recurring_parts(
            pages, url_host(url), hashes, template_col, min_share, min_pages
        )
        .withColumn("text", extract_texts(markup, template_col))
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop(template_col)
    )


def _subtree_frequencies(page: Page, recurring: pa.StructScalar) -> dict[int, float]:
    """Map each of the page's recurring subtree hashes to the fraction of site pages containing it.

    The denominator is smoothed by adding one page, so three out of three does not count as 100%.
    """
    if not recurring.is_valid:
        return {}
    site_hashes, page_counts = (
        recurring[name].values.to_numpy() for name in ("parts", "pages")
    )
    page_hashes = np.array(page.subtree_hashes(), np.int64)
    indices = np.searchsorted(site_hashes, page_hashes).clip(max=len(site_hashes) - 1)
    matched_indices = indices[site_hashes[indices] == page_hashes]
    frequencies = page_counts[matched_indices] / (recurring["site_pages"].as_py() + 1)
    return dict(
        zip(site_hashes[matched_indices].tolist(), frequencies.tolist(), strict=True)
    )
