"""Extract the main text of web pages by removing each site's template.

The first pass hashes every block's subtree, and Spark counts the hashes per host. The second pass removes the
recurring subtrees. Boilerplate that cannot be detected by frequency, such as user comments or the menu of a host
with only two pages, is then identified by its markup.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionfeed.llm.arrays import from_list_array
from motionfeed.llm.frames import batch_udf, materialize_step
from motionfeed.llm.markup import PROSE_TAGS, Element, Page
from motionfeed.llm.urls import extract_host
from motionfeed.operators.joins import join_per_key

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav search select svg template".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
_CLASS_ID_ROLE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_][\w-]+")
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none"""
)

_EXTRACTION_SCHEMA = (
    "struct<text: string, n_template_chars: long, n_markup_chars: long>"
)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for treating a subtree as part of its host's template. Pages with the same main text count once.

    A subtree must appear on at least ``min_pages`` pages, and reach either ``min_share`` of the host's pages or
    ``many_pages`` (which covers section-specific blocks on large hosts). Articles sometimes quote the same lines, so
    article paragraphs must reach ``prose_pages`` and ``prose_share``. If ``use_markup`` is false, only the template
    is removed.
    """

    min_pages: int = 3
    min_share: float = 0.02
    prose_pages: int = 5
    prose_share: float = 0.7
    use_markup: bool = True
    many_pages: int = 10


def detect_page_templates(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the digests of each page's ``recurring`` subtrees, keyed by ``host`` and ``page`` hash.

    The ``common`` subset meets ``min_share``, and the ``pervasive`` subset meets the prose thresholds. Each row
    holds only its own page's digests, regardless of the size of the host's template.
    """
    outline = batch_udf(_build_outlines, "struct<article: long, digests: array<long>>")(
        F.make_valid_utf8("html")
    )
    outlines = pages.select(*_page_key(), "html").filter(F.col("host") != "")
    outlines = materialize_step(
        outlines.withColumn("outline", outline).select("host", "page", "outline.*"),
        "outlines",
    )
    articles = outlines.groupBy("host", "article").agg(
        F.min("digests").alias("digests")
    )
    digest_counts = (
        articles.select("host", F.explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .count()
    )
    host_page_counts = articles.groupBy("host").agg(F.count("*").alias("pages"))
    share = F.col("count") / F.col("pages")
    meets_prose_thresholds = (F.col("count") >= rules.prose_pages) & (
        share >= rules.prose_share
    )
    candidates = join_per_key(
        digest_counts.filter(F.col("count") >= rules.min_pages),
        host_page_counts,
        ["host"],
    )
    candidates = candidates.withColumns(
        {"is_common": share >= rules.min_share, "is_pervasive": meets_prose_thresholds}
    )
    recurring = materialize_step(
        candidates.filter(F.col("is_common") | (F.col("count") >= rules.many_pages)),
        "recurring",
    )
    subtrees = outlines.select("host", "page", F.explode("digests").alias("digest"))
    # Materialize before aggregating so the join can split partitions skewed by a subtree that many pages share.
    matches = materialize_step(
        subtrees.join(recurring.drop("count", "pages"), ["host", "digest"]), "matches"
    )
    return matches.groupBy("host", "page").agg(
        F.collect_set("digest").alias("recurring"),
        F.collect_set(F.when(F.col("is_common"), F.col("digest"))).alias("common"),
        F.collect_set(F.when(F.col("is_pervasive"), F.col("digest"))).alias(
            "pervasive"
        ),
    )


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, with the number of characters each step removed.

    Character references are decoded, and whitespace within and between blocks is collapsed to a single space.
    Null HTML yields empty text. A page without a host has no template.
    """
    keyed_pages = pages.select("page_id", "url", "html", *_page_key())
    # Adaptive query execution handles the join skew caused by pages with many duplicates.
    pages_with_templates = keyed_pages.join(
        materialize_step(detect_page_templates(pages, rules), "templates"),
        ["host", "page"],
        "left",
    )
    extract_udf = batch_udf(partial(_extract_batch, rules), _EXTRACTION_SCHEMA)
    extracted = extract_udf(
        F.make_valid_utf8("html"), "recurring", "common", "pervasive"
    )
    return pages_with_templates.select(
        "page_id", "url", extracted.alias("found")
    ).select("page_id", "url", "found.*")


def _page_key() -> list[Column]:
    """Return a page's join key: its host and content hash, since ids may be null or duplicated."""
    return [extract_host("url").alias("host"), F.xxhash64("html").alias("page")]


def _build_outlines(pages: pa.Array) -> pa.Array:
    outlines = []
    for page in map(Page, pages.to_pylist()):
        article_text = _extract_page_text(page, set(), set(), set(), use_markup=True)[
            "text"
        ]
        digests = sorted({element.digest for element in page.elements} - {None})
        outlines.append(
            {
                "article": xxhash.xxh3_64_intdigest(article_text.encode()) >> 1,
                "digests": digests,
            }
        )
    return pa.array(outlines)


def _extract_batch(
    rules: TemplateRules, pages: pa.Array, *templates: pa.ListArray
) -> pa.Array:
    digest_lists = [from_list_array(template) for template in templates]
    results = []
    for row, html in enumerate(pages.to_pylist()):
        page_digest_sets = (
            set(digests[offsets[row] : offsets[row + 1]].tolist())
            for digests, offsets in digest_lists
        )
        results.append(
            _extract_page_text(Page(html), *page_digest_sets, rules.use_markup)
        )
    return pa.array(results)


def _extract_page_text(
    page: Page,
    recurring: set[int],
    common: set[int],
    pervasive: set[int],
    use_markup: bool,
) -> dict:
    recurring_elements = [
        element for element in page.elements if element.digest in recurring
    ]
    non_link_text = _remove_element_text(
        page.pieces, [element for element in page.elements if element.tag == "a"]
    )
    boilerplate = _find_boilerplate_elements(page, non_link_text)
    # Text repeated on only a small share of pages, such as versions of one story, still helps locate the article.
    article = _find_article_element(
        page,
        _remove_element_text(non_link_text, boilerplate),
        [element for element in recurring_elements if element.digest in common],
    )

    def is_template(element: Element) -> bool:
        is_prose = (
            article.parent is not None
            and article.holds(element)
            and element.tag in PROSE_TAGS
        )
        return element.digest in pervasive if is_prose else not element.holds(article)

    non_template_text = main_text = _remove_element_text(
        page.pieces, list(filter(is_template, recurring_elements))
    )
    if use_markup:
        main_text = _remove_element_text(
            non_template_text,
            boilerplate + _find_link_lists(page, non_link_text, article),
        )[article.first : article.end]
    total_chars, non_template_chars, main_chars = (
        _cumulative_lengths(fragments)[-1]
        for fragments in (page.pieces, non_template_text, main_text)
    )
    normalized_text = " ".join("".join(main_text).split())
    return {
        "text": normalized_text,
        "n_template_chars": total_chars - non_template_chars,
        "n_markup_chars": non_template_chars - main_chars,
    }


def _find_boilerplate_elements(page: Page, non_link_text: list[str]) -> list[Element]:
    """Find elements with boilerplate markup, excluding the article's own header and page-level wrappers."""
    content_ancestors = set()
    for element in page.elements:
        ancestor = element if element.tag in ("h1", "main") else None
        while ancestor and ancestor not in content_ancestors:
            content_ancestors.add(ancestor)
            ancestor = ancestor.parent
    offsets = _cumulative_lengths(non_link_text)

    def is_exempt(element: Element) -> bool:
        is_wrapper = (
            element.tag != "header"
            and 2 * (offsets[element.end] - offsets[element.first]) > offsets[-1]
        )
        return element in content_ancestors and (
            is_wrapper or bool({element.tag, element.parent.tag} & {"article", "main"})
        )

    return [
        element
        for element in page.elements
        if _has_boilerplate_markup(element) and not is_exempt(element)
    ]


def _has_boilerplate_markup(element: Element) -> bool:
    if (
        element.tag in _BOILERPLATE_TAGS
        or not element.attributes
        or element.tag in ("html", "body")
    ):
        return element.tag in _BOILERPLATE_TAGS
    attributes = element.attributes.lower()
    if ("hidden" in attributes or "none" in attributes) and _HIDDEN_PATTERN.search(
        attributes
    ):
        return True
    # Avoid false positives: heading ids derive from their text, and syntax highlighting uses "comment" classes.
    if element.tag in ("h1", "h2", "h3", "h4") or element.parent.tag in ("code", "pre"):
        return False
    names = " ".join(_CLASS_ID_ROLE_PATTERN.findall(attributes))
    return bool(names) and not _BOILERPLATE_NAMES.isdisjoint(
        re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", names))
    )


def _find_article_element(
    page: Page, candidate_text: list[str], recurring_elements: list[Element]
) -> Element:
    """Return the ``article`` or ``main`` with the most text, or else the smallest element with the headline and body."""
    candidate_offsets = _cumulative_lengths(candidate_text)
    unique_offsets = _cumulative_lengths(
        _remove_element_text(candidate_text, recurring_elements)
    )

    def score_element(element: Element) -> tuple[int, int]:
        return (
            unique_offsets[element.end] - unique_offsets[element.first],
            candidate_offsets[element.end] - candidate_offsets[element.first],
        )

    for tag in ("article", "main", "h1"):
        best = max(
            (element for element in page.elements if element.tag == tag),
            key=score_element,
            default=None,
        )
        if best and any(score_element(best)):
            headline_chars = score_element(best)[0] if tag == "h1" else 0
            while (
                tag == "h1"
                and best.parent
                and 5 * (score_element(best)[0] - headline_chars)
                <= unique_offsets[-1] - headline_chars
            ):
                best = best.parent
            if tag == "h1" or 20 * score_element(best)[0] >= unique_offsets[-1]:
                return best
    return page.elements[0]


def _find_link_lists(
    page: Page, non_link_text: list[str], article: Element
) -> list[Element]:
    """Find lists and containers with high link density, unless an ``article`` tag marks the main content."""
    if article.tag == "article":
        return []
    text_offsets = _cumulative_lengths(page.pieces)
    non_link_offsets = _cumulative_lengths(non_link_text)
    containers = (
        element for element in page.elements if element.tag in ("div", "ol", "td", "ul")
    )
    return [
        element
        for element in containers
        if 5 * (non_link_offsets[element.end] - non_link_offsets[element.first])
        < text_offsets[element.end] - text_offsets[element.first]
    ]


def _remove_element_text(fragments: list[str], elements: list[Element]) -> list[str]:
    result, prev_end = fragments[:], 0
    for start, end in sorted((element.first, element.end) for element in elements):
        if end > prev_end:
            start, prev_end = max(start, prev_end), end
            result[start:end] = [""] * (end - start)
    return result


def _cumulative_lengths(fragments: list[str]) -> list[int]:
    """Return prefix sums of the fragment lengths, ignoring each fragment's leading and trailing whitespace."""
    return list(accumulate(map(len, map(str.strip, fragments)), initial=0))
