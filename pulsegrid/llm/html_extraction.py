"""Extract the main text of web pages by template inference (Arasu and Garcia-Molina, 2003).

A token is a tag or text block at a given DOM path. Its occurrence vector holds its count in each
page of the host, and tokens with the same vector form an equivalence class. Classes that are
frequent, contain markup and are consistently ordered make up the host's template. Nested along the
DOM tree, they define slots that hold page-specific text. The article is the slot that typically has
the most text, excluding static template text and anything the markup declares as boilerplate. CSS
classes and ids only influence that choice: they never remove an ancestor of the selected slot or
inline text.

A host can have any number of layouts. Pages with the same container structure share a layout, and
an equivalence class only needs to be frequent within that layout.
"""

from collections import Counter
from itertools import accumulate

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from pulsegrid.llm.documents import (
    rowwise_arrow_udf,
    salted_join,
    join_skewed_totals,
    spread,
    stored,
)
from pulsegrid.llm.html_pages import (
    CONTENT_WEIGHTS,
    Block,
    Element,
    BoilerplateSignal,
    Page,
)

_TOKENS_SCHEMA = "array<struct<token: long, n: int, position: int, is_markup: boolean, slot_chars: long>>"
_LAYOUT_KEY = ["host", "layout"]
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_MIN_ORDERED_SHARE = 0.5
# Link density above which an element counts as a menu; lower if its name hints at boilerplate.
_MENU_LINK_SHARE = 0.7
_HINTED_LINK_SHARE = 0.3


def extract_main_text(pages: DataFrame, min_share: float = 0.3) -> DataFrame:
    """Extract ``text`` and ``n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. See `infer_templates` for ``min_share``. ``has_template`` is false when
    extraction falls back to the page's own slots: it is the only page of its host, it has no URL,
    or its sibling pages are near-duplicates of it.

    Null or empty markup yields empty text. Each row is extracted in full regardless of its id, and
    duplicate rows are preserved. Ties between slots resolve to the first one. Other columns are
    ignored, and empty input yields empty output.
    """
    templates = stored(infer_templates(pages, min_share), "templates")
    layout_udf = rowwise_arrow_udf(
        lambda markup: (_layout(Page(markup)),), "layout long"
    )
    extract_udf = rowwise_arrow_udf(
        _extract_page_text, "text string, n_chars long, has_template boolean"
    )
    return (
        pages.select("page_id", "url", _host(), _markup())
        .select("*", spread(layout_udf("markup")))
        .join(templates, ["host", "layout"], "left")
        .select("page_id", "url", spread(extract_udf("markup", "tokens", "slot_chars")))
    )


def infer_templates(pages: DataFrame, min_share: float = 0.3) -> DataFrame:
    """Infer the template ``tokens`` and their ``slot_chars`` for each ``host`` and ``layout``.

    An equivalence class must occur in at least two pages and in ``min_share`` of the layout's or
    host's pages, which also bounds template size relative to the average page. Classes are computed
    per host, so a page whose layout differs by an optional section keeps its template. Slot sizes
    are averaged per layout, falling back to the host mean when the layout has only one supporting
    page. Occurrence vectors are compared by an order-independent hash aggregate, so no task needs
    all pages of a host.
    """
    tokenise_udf = rowwise_arrow_udf(
        page_tokens, f"layout long, tokens {_TOKENS_SCHEMA}"
    )
    tokenised = pages.select(_host(), spread(tokenise_udf(_markup())))
    tokenised = tokenised.where("host != ''").withColumn(
        "page", monotonically_increasing_id()
    )
    tokenised = stored(tokenised, "page-tokens")
    frequent = stored(_frequent_tokens(tokenised, min_share), "frequent-tokens")
    classes = map_from_entries(collect_list(struct("token", "vector"))).alias("classes")
    occurrences = (
        salted_join(
            tokenised,
            frequent.groupBy(*_LAYOUT_KEY).agg(classes),
            _LAYOUT_KEY,
            by="page",
        )
        .select("host", "page", "classes", inline("tokens"))
        .withColumn("vector", try_element_at("classes", col("token")))
        .where("vector IS NOT NULL")
    )

    order_hash = xxhash64(
        sort_array(collect_list(struct("position", "token")))["token"]
    )
    valid_classes = (
        occurrences.groupBy("host", "vector", "page")
        .agg(order_hash.alias("order"), bool_or("is_markup").alias("has_markup"))
        .where("has_markup")
        .groupBy("host", "vector", "order")
        .count()
        .groupBy("host", "vector")
        .agg((F.max("count") / F.sum("count")).alias("ordered_share"))
        .where(col("ordered_share") > _MIN_ORDERED_SHARE)
    )
    return (
        frequent.join(valid_classes, ["host", "vector"], "left_semi")
        .groupBy("host", "layout")
        .agg(sort_array(collect_list(struct("token", "mean_chars"))).alias("template"))
        .select("host", "layout", "template.token", "template.mean_chars")
        .toDF("host", "layout", "tokens", "slot_chars")
    )


def _frequent_tokens(tokenised: DataFrame, min_share: float) -> DataFrame:
    """Return the frequent tokens of each layout with their ``vector`` and ``mean_chars``."""
    occurrences = tokenised.select(*_LAYOUT_KEY, "page", inline("tokens"))
    layout_stats = occurrences.groupBy(*_LAYOUT_KEY, "token").agg(
        bit_xor(xxhash64("page", "n")).alias("vector"),
        count("*").alias("support"),
        F.sum("slot_chars").alias("chars"),
    )
    layout_stats = stored(layout_stats, "layout-tokens")
    host_stats = layout_stats.groupBy("host", "token").agg(
        bit_xor("vector").alias("vector"),
        F.sum("support").alias("host_support"),
        F.sum("chars").alias("host_chars"),
    )
    host_stats = stored(host_stats.where("host_support > 1"), "host-tokens")
    recurring = stored(
        layout_stats.drop("vector").join(host_stats, ["host", "token"]), "recurring"
    )
    layouts = stored(
        tokenised.groupBy(*_LAYOUT_KEY).agg(count("*").alias("pages")), "layouts"
    )
    hosts = layouts.groupBy("host").agg(F.sum("pages").alias("host_pages"))
    mean_chars = (
        "if(support > 1, chars / support, host_chars / host_support) AS mean_chars"
    )
    return (
        salted_join(
            recurring,
            join_skewed_totals(layouts, hosts, "host"),
            _LAYOUT_KEY,
            by="token",
        )
        .where(
            expr("greatest(support / pages, host_support / host_pages)") >= min_share
        )
        .selectExpr(*_LAYOUT_KEY, "token", "vector", mean_chars)
    )


def _host() -> Column:
    host = regexp_extract(col("url").cast("string"), r"//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return lower(host).alias("host")


def _markup() -> Column:
    return coalesce(col("html").cast("string"), lit("")).alias("markup")


def _layout(page: Page) -> int:
    """Hash the DOM paths of the page's containers, excluding those embedded in longer text."""
    slot_chars = _count_slot_chars(page.blocks)
    cum_chars = [0, *accumulate(len(block.text) for block in page.blocks)]
    root, *elements = page.elements
    layout_elements = {root}
    for element in elements:
        n_chars = cum_chars[element.end_block] - cum_chars[element.first_block]
        is_embedded = (
            element.parent is not root and n_chars < slot_chars[element.parent.slot]
        )
        if element.parent in layout_elements and not is_embedded:
            layout_elements.add(element)
    signature = sorted(
        {element.token for element in layout_elements if element.slot is element}
    )
    return xxhash.xxh3_64_intdigest(repr(signature).encode()) >> 1


def page_tokens(markup: str) -> tuple[int, list[tuple]]:
    """Return the page's layout hash and one tuple per distinct token.

    Each tuple holds the token, its count, first position, markup flag and maximum slot text length.
    """
    page = Page(markup)
    content = [block for block in page.blocks if block.element.trust]
    max_chars: Counter[int] = Counter()
    for slot, n_chars in _count_slot_chars(content).items():
        max_chars[slot.token] = max(max_chars[slot.token], n_chars)
    entries = [
        (2 * element.first_block, element.token, True) for element in page.elements
    ]
    entries += [
        (2 * block_idx + 1, block.token, False)
        for block_idx, block in enumerate(page.blocks)
        if block.element.trust
    ]
    counts = Counter(token for _, token, _ in entries)
    first_seen = {
        token: (position, is_markup) for position, token, is_markup in reversed(entries)
    }
    rows = [
        (token, counts[token], *first, max_chars[token])
        for token, first in first_seen.items()
    ]
    return _layout(page), rows


def _count_slot_chars(blocks: list[Block]) -> Counter[Element]:
    """Count the non-link characters in ``blocks`` per slot."""
    slot_chars: Counter[Element] = Counter()
    for block in blocks:
        slot_chars[block.element.slot] += len(block.text) - block.link_chars
    return slot_chars


def _extract_page_text(
    markup: str, tokens: list[int] | None, slot_chars: list[float] | None
) -> tuple:
    page = Page(markup)
    template = _match_template(page, dict(zip(tokens or (), slot_chars or ())))
    content = [block for block in page.blocks if block.element.trust]
    if not (main_slot := _find_main_slot(content, template)):
        return "", 0, bool(template)
    static_chars = _count_slot_chars(
        [block for block in content if block.token in template]
    )
    if 2 * static_chars[main_slot] > template.get(main_slot.token, 0):
        # Pages that share most of their main slot are near-duplicates, so discard the template.
        template = {}

    article_elements = _article_elements(page, main_slot)
    article_blocks = _drop_template_blocks(content, article_elements, template)
    if article_blocks and not any(
        block.element.tag == "h1" for block in article_blocks
    ):
        headlines = [
            block
            for block in content[: content.index(article_blocks[0])]
            if block.element.tag == "h1"
            and not block.link_chars
            and block.token not in template
            if block.element.trust
            > main_slot.trust * CONTENT_WEIGHTS[BoilerplateSignal.NAMED]
        ]
        article_blocks = headlines[-1:] + article_blocks
    text = "\n".join(block.text for block in article_blocks)
    return text, len(text), bool(template)


def _drop_template_blocks(
    content: list[Block], elements: set[Element], template: dict
) -> list[Block]:
    """Return the article's blocks without static template text.

    A static subheading is kept if the block that follows it is kept.
    """
    retained, keep_block = [], False
    for block in reversed(content):
        is_content_heading = keep_block and block.element.tag in _SUBHEADINGS
        keep_block = block.element in elements and (
            is_content_heading or block.token not in template
        )
        if keep_block:
            retained.append(block)
    return retained[::-1]


def _match_template(page: Page, layout_template: dict[int, float]) -> dict[int, float]:
    """Restrict the template to tokens in the page whose ancestors are all in the template too."""
    matched: dict[int, float] = {}
    elements = ((element.token, element.parent) for element in page.elements)
    for token, parent in (
        *elements,
        *((block.token, block.element) for block in page.blocks),
    ):
        if token in layout_template and (parent is None or parent.token in matched):
            matched[token] = layout_template[token]
    return matched


def _find_main_slot(content: list[Block], template: dict[int, float]) -> Element | None:
    """Find the slot with the most weighted non-template text, using this page and the layout mean.

    Slots inside ``<article>`` or ``<main>`` take priority, led by articles with a headline. A slot
    that is itself named as boilerplate qualifies only if it has both a headline and body text.
    """
    chars = _count_slot_chars(content)
    static_chars = _count_slot_chars(
        [block for block in content if block.token in template]
    )
    headlines = [block for block in content if block.element.tag == "h1"]
    h1_articles = {block.element.article for block in headlines}
    headline_chars = _count_slot_chars(headlines)

    def score_slot(slot: Element) -> tuple:
        dynamic_chars = (
            chars[slot] + template.get(slot.token, chars[slot]) - 2 * static_chars[slot]
        )
        article = slot.article
        has_headline = (
            article is not None and article.tag == "article" and article in h1_articles
        )
        in_article = (
            article is not None
            and slot.trust > CONTENT_WEIGHTS[BoilerplateSignal.NAMED]
        )
        return (
            has_headline,
            in_article,
            slot.trust * dynamic_chars,
            slot.trust * chars[slot],
        )

    candidates = (
        s
        for s in chars
        if s.mark < BoilerplateSignal.NAMED or 0 < headline_chars[s] < chars[s]
    )
    return max(candidates, key=score_slot, default=None)


def _article_elements(page: Page, main_slot: Element) -> set[Element]:
    """Return the non-boilerplate elements of the article that contains the main slot."""
    if main_slot.article and main_slot.article.tag == "article":
        roots = {main_slot.article}
    elif main_slot.tag == "section" and main_slot.parent.parent and not main_slot.label:
        roots = {main_slot.parent}
    else:
        match_path = main_slot.label or main_slot.tag == "section"
        roots = {
            e
            for e in page.elements
            if e is main_slot or (match_path and e.token == main_slot.token)
        }

    cum_chars = [0, *accumulate(len(block.text) for block in page.blocks)]
    cum_link_chars = [0, *accumulate(block.link_chars for block in page.blocks)]

    def is_boilerplate(element: Element) -> bool:
        start = element.first_block
        end = element.end_block
        link_density = (cum_link_chars[end] - cum_link_chars[start]) / max(
            cum_chars[end] - cum_chars[start], 1
        )
        if element.mark is BoilerplateSignal.HINTED:
            return link_density > _HINTED_LINK_SHARE
        return element.mark >= BoilerplateSignal.NAMED or (
            link_density > _MENU_LINK_SHARE and end - start > 1
        )

    ancestors, node = set(), main_slot
    while node:
        ancestors.add(node)
        node = node.parent
    included = set(roots)
    for element in page.elements:
        if element.parent in included and element.tag != "article":
            if element in ancestors or not is_boilerplate(element):
                included.add(element)
    return included
