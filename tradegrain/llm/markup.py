"""Score weights for HTML elements, derived from boilerplate signals in their tags, names and captions."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping

from tradegrain.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Weights for elements explicitly marked as boilerplate, and for those whose name only suggests it.
BOILERPLATE_WEIGHT = 0.001
AMBIGUOUS_WEIGHT = 0.8

BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())

# Keywords in classes, ids and roles, in order: boilerplate markers, ambiguous words that may also be a section's
# topic, neutral layout words, article markers, and body text markers.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disqus footer gdpr masthead menu nav navbar newsletter pager pagination popup promo "
    "sidebar signup sponsor sponsored subscribe toolbar topbar widget".split()
)
AMBIGUOUS_WORDS = frozenset(
    "advertising alert consent copyright dialog disclaimer discussion foot header legal login modal navigation notice "
    "recommended related replies reply respond search share sharing side social tags".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container form global inner left links list page panel posts primary "
    "right secondary section site stories top wrap wrapper".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
LEAD_WORDS = frozenset("body intro lead note paragraph quote summary text".split())

# Visible captions that identify an element as boilerplate.
_BOILERPLATE_CAPTION = re.compile(
    r"(([0-9]+ |readers?'? |user )?comments( \([0-9]+\))?|[0-9]+ (comment|reply|replies|responses?)"
    r"|leave a (comment|reply)|related (articles|links|posts|stories)|advertisement|sponsored( content| links)?):?",
    re.IGNORECASE,
)

# On table elements, these words refer to the table rather than the page.
_TABLE_PARTS = frozenset("tbody td tfoot th thead tr".split())
_TABLE_WORDS = frozenset("foot footer header".split())

_INDICATOR_WORDS = BOILERPLATE_WORDS | AMBIGUOUS_WORDS
_KNOWN_WORDS = _INDICATOR_WORDS | LAYOUT_WORDS | ARTICLE_WORDS

# Modifier classes such as "has-sidebar" or "tag-social" describe an element without identifying its role.
_MODIFIER_PREFIX = re.compile(r"(has|no|with|without|tag|category)[-_]")
_NAME_SEPARATOR = re.compile(r"[0-9]{0,2}(?:[\W_]+|$)|(?<=[a-z])(?=[A-Z])")

# Text next to the title with fewer characters than this is treated as a byline or tagline, not body text.
MAX_BYLINE_LENGTH = 80


def markup_weights(page: Page) -> dict[Element | None, float]:
    """Return the weight of each element's direct text: the minimum over the element and its ancestors.

    Article wrappers are not penalized for their names, and an article's own header does not penalize its headings.
    """
    sizes = page.totals((block.element, len(block.text)) for block in page.blocks)
    landmarks = page.totals(
        (node, 1)
        for node in page.elements
        if node.tag in ("h1", "main") and sizes[node]
    )
    first_blocks = _find_first_blocks(page)
    boilerplate = {node for node in page.elements if node.tag in BOILERPLATE_TAGS}
    boilerplate |= {
        node
        for node in _find_captioned_elements(page, first_blocks, sizes)
        if not landmarks[node]
    }
    base_weights = {
        node: _name_weight(node, first_block)
        for node, first_block in first_blocks.items()
    }
    base_weights = {
        node: weight
        for node, weight in base_weights.items()
        if not (landmarks[node] and 2 * sizes[node] > sizes[None])
    }
    base_weights |= dict.fromkeys(
        _find_false_boilerplate(
            page,
            {node for node in base_weights if base_weights[node] == BOILERPLATE_WEIGHT},
            boilerplate,
        ),
        1.0,
    )
    base_weights |= dict.fromkeys(boilerplate, BOILERPLATE_WEIGHT)

    weights = page.handed_down(
        1.0, lambda inherited, node: min(inherited, base_weights.get(node, 1.0))
    )
    in_article = page.handed_down(
        False, lambda inherited, node: inherited or marks_article(node)
    )
    headers = {
        node
        for node, weight in base_weights.items()
        if weight < 1 and in_article[node] and "header" in {node.tag, *words(node)}
    }
    heading_weights = page.handed_down(
        1.0,
        lambda inherited, node: (
            inherited
            if node in headers
            else min(inherited, base_weights.get(node, 1.0))
        ),
    )
    return weights | {
        node: heading_weights[node]
        for node in page.elements
        if node.tag in HEADING_TAGS
    }


def words(element: Element) -> frozenset[str]:
    """Return the words in an element's names and id."""
    return _tokenize_names(element.id, *element.names)


def marks_article(element: Element) -> bool:
    """Return whether an element's tag or name marks it as an article container."""
    return element.tag in ARTICLE_WORDS or not ARTICLE_WORDS.isdisjoint(words(element))


def has_telling_name(element: Element) -> bool:
    """Return whether the names or id indicate boilerplate. Ambiguous id words may be anchors and are ignored."""
    return bool(
        _tokenize_names(*element.names) & _INDICATOR_WORDS
        or _tokenize_names(element.id) & BOILERPLATE_WORDS
    )


def _name_weight(node: Element, first_block: Block) -> float:
    """Weight an element by name. A class states its role, but an id like "legal-background" may be a topic anchor."""
    indicators = _tokenize_names(*node.names) & _INDICATOR_WORDS
    if node.tag == "form" or (
        indicators - _TABLE_WORDS if node.tag in _TABLE_PARTS else indicators
    ):
        return BOILERPLATE_WEIGHT
    id_words = _tokenize_names(node.id)
    if id_words.isdisjoint(_INDICATOR_WORDS):
        return AMBIGUOUS_WEIGHT if indicators else 1.0
    may_be_topic = (
        id_words.isdisjoint(BOILERPLATE_WORDS)
        or node.tag == "section"
        or node.tag in HEADING_TAGS
    )
    matches_heading = (
        first_block.element.tag in HEADING_TAGS
        and id_words == _tokenize_names(first_block.text)
    )
    return (
        AMBIGUOUS_WEIGHT
        if may_be_topic and (matches_heading or not id_words <= _KNOWN_WORDS)
        else BOILERPLATE_WEIGHT
    )


def _find_first_blocks(page: Page) -> dict[Element, Block]:
    """Map each element that contains text blocks to its first block."""
    first_blocks = {}
    for block in page.blocks:
        for node in block.element.lineage():
            if node in first_blocks:
                break
            first_blocks[node] = block
    return first_blocks


def _find_captioned_elements(
    page: Page, first_blocks: Mapping[Element, Block], sizes: Mapping[Element, int]
) -> set[Element]:
    """Find elements that start with a boilerplate caption as their heading, or contain only the caption."""
    captioned = set()
    for block in page.blocks:
        if _BOILERPLATE_CAPTION.fullmatch(block.text):
            leaf = block.element
            if (
                leaf.tag in HEADING_TAGS
                and leaf.parent.tag in ("div", "section")
                and first_blocks[leaf.parent] is block
            ):
                captioned.add(leaf.parent)
            elif leaf.tag == "div" and sizes[leaf] == len(block.text):
                captioned.add(leaf)
    return captioned


def _find_false_boilerplate(
    page: Page, flagged: set[Element], boilerplate: set[Element]
) -> set[Element]:
    """Find article wrappers misclassified as boilerplate because of a class such as "comments-open".

    This applies when no title or article-marked text lies outside the elements ``flagged`` by name, and one of them
    contains the title, ``main`` or the only ``article``, and clearly more non-link text of its own than the rest of
    the page.
    """
    in_boilerplate = page.handed_down(
        False, lambda inherited, node: inherited or node in boilerplate
    )
    nearest_flagged = page.handed_down(
        None, lambda inherited, node: node if node in flagged else inherited
    )
    in_article = page.handed_down(
        False, lambda inherited, node: inherited or marks_article(node)
    )
    blocks = [block for block in page.blocks if not in_boilerplate[block.element]]
    prose_lengths = Counter()
    for text, link_length, leaf in blocks:
        if not nearest_flagged[leaf] and (leaf.tag == "h1" or in_article[leaf]):
            return set()
        prose_lengths[nearest_flagged[leaf]] += len(text) - link_length
    non_empty = [
        node
        for node, count in page.totals((block.element, 1) for block in blocks).items()
        if node and count
    ]
    tags = (
        ("h1", "main", "article")
        if sum(node.tag == "article" for node in non_empty) == 1
        else ("h1", "main")
    )
    landmarks = page.totals((node, 1) for node in non_empty if node.tag in tags)
    best = max(
        (node for node in prose_lengths if node and landmarks[node]),
        key=prose_lengths.get,
        default=None,
    )
    return (
        flagged.intersection(best.lineage())
        if prose_lengths[best] >= prose_lengths[None] + MAX_BYLINE_LENGTH
        else set()
    )


def _tokenize_names(*names: str) -> frozenset[str]:
    if not any(names):
        return frozenset()
    joined = " ".join(name for name in names if not _MODIFIER_PREFIX.match(name))
    return frozenset(word.lower() for word in _NAME_SEPARATOR.split(joined) if word)
