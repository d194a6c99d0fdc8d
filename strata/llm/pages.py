"""Main text of web pages, by removing what a site repeats.

The elements of every page are hashed with their content and counted per host. What recurs on nine tenths of a
host's pages is its template and is deleted from the whole page first, whatever its markup. Of the rest, the articles
remain, with what their ``main`` element says around them, without the parts that their tags or names declare to be
something else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.page_tree import INLINE, Element, read_page, subtree_hash
from strata.tables import read_table

#: A subtree is a template when it recurs on this share of a host's different pages, and on this many.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.9, 10

#: The pages of a host meet its templates in this many shares, since one host may hold a large part of all pages.
HOST_SHARES = 64

#: Elements that never belong to an article.
OTHER_TAGS = frozenset(
    "aside button canvas dialog footer form head iframe input menu nav noscript object script select style svg template "
    "textarea title".split()
)

#: Words in a class, id or role that declare something other than the article.
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|comments?|replies"
    r"|respond|disqus|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|search)(?:$|[\s_-])",
    re.IGNORECASE,
)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or "main" in element.names.split()


def _around_the_article(page: Element) -> set[int]:
    """The elements that hold all titles and articles of a page. Their names speak of the page, as ``no-sidebar`` does."""
    held: dict[int, int] = {}

    def count(element: Element) -> int:
        below = sum(count(child) for child in element.children if not isinstance(child, str))
        held[id(element)] = n = below + (element.tag == "h1" or _is_article(element))
        return n

    total = count(page)
    return {key for key, n in held.items() if n == total > 0}


def _is_other(element: Element, around: set[int]) -> bool:
    if element.tag == "header":
        return not any(inner.tag in ("h1", "h2") for inner in element.elements())
    if element.tag in OTHER_TAGS:
        return True
    named = element.names and element.tag not in ("html", "body") and id(element) not in around
    return bool(named) and OTHER_NAMES.search(element.names) is not None


def _delete_templates(element: Element, templates: frozenset[int]) -> None:
    is_template = lambda child: not isinstance(child, str) and _may_be_template(child) and subtree_hash(child) in templates
    element.children = [child for child in element.children if not is_template(child)]
    for child in element.children:
        if not isinstance(child, str):
            _delete_templates(child, templates)


def _may_be_template(element: Element) -> bool:
    """Parts that hold a page's own title or its article are not templates, even where pages are copies of each other."""
    if element.tag in INLINE or element.tag in ("html", "body", "h1") or _is_article(element):
        return False
    return not any(inner.tag == "h1" or _is_article(inner) for inner in element.elements())


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``templates``, the hashes of the subtrees that recur on many of its pages.

    Copies of a page count once. A host has few templates, since each one is on nearly all of its pages.
    """

    @F.pandas_udf("array<long>")
    def subtrees(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            yield pd.Series(
                [list({subtree_hash(e) for e in read_page(html or "").elements() if _may_be_template(e)}) for html in htmls]
            )

    known = pages.select(host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("page"), "html").where("host <> ''")
    sizes = known.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    recurring = (
        known.select("host", "page", F.explode(subtrees("html")).alias("subtree"))
        .distinct()
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= TEMPLATE_PAGES)
    )
    often = recurring.join(sizes, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    return often.groupBy("host").agg(F.collect_list("subtree").alias("templates"))


def main_text(html: str, templates: frozenset[int] = frozenset()) -> str:
    """The blocks of a page's articles, one per line, each with single spaces; empty if the page has no text of its own."""
    page = read_page(html)
    if templates:
        _delete_templates(page, templates)
    around = _around_the_article(page)
    blocks: list[list[str]] = [[]]

    def visit(element: Element) -> None:
        for child in element.children:
            if isinstance(child, str):
                blocks[-1].append(child)
            elif child.tag == "br":
                blocks[-1].append(" ")
            elif child.tag in INLINE:
                if not _is_other(child, around):
                    visit(child)
            else:
                blocks.append([])
                if not _is_other(child, around):
                    visit(child)
                blocks.append([])

    for article in _articles(page, around) or [page]:
        blocks.append([])
        visit(article)
    lines = (" ".join("".join(parts).split()) for parts in blocks)
    return "\n".join(line for line in lines if line)


def _articles(element: Element, around: set[int]) -> list[Element]:
    """The outermost ``main`` elements and articles that are no part of something else, in page order."""
    found = []
    for child in element.children:
        if isinstance(child, str) or _is_other(child, around):
            continue
        found.extend([child] if _is_article(child) else _articles(child, around))
    return found


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row; a null or empty page has an empty text.

    Pages whose address names no host have no site templates. Other columns are not looked at.
    """

    @F.pandas_udf("string")
    def texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, templates in batches:
            own = (frozenset() if t is None else frozenset(t.tolist()) for t in templates)
            yield pd.Series([main_text(html or "", t) for html, t in zip(htmls, own, strict=True)], dtype=object)

    pages = pages.select("page_id", "url", "html")
    shares = F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))
    sited = (
        pages.withColumn("host", host_of(F.col("url")))
        .withColumn("share", F.pmod(F.xxhash64("page_id"), F.lit(HOST_SHARES)).cast("int"))
        .join(host_templates(pages).withColumn("share", F.explode(shares)), ["host", "share"], "left")
    )
    extracted = sited.select("page_id", "url", texts("html", "templates").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def run_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"))
