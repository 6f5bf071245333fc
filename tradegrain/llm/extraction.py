"""Main content extraction from web pages using tag-path ratios (based on Wu et al. 2013).

An article's paragraphs share a root-to-leaf tag path with more text and punctuation than the paths of menus, teasers
and notices. Blocks are grouped by path, and the ratios are smoothed so that headings, lists and tables inherit the
ratios of the surrounding paragraphs. The smoothed ratios are then combined into one score and compared with a
threshold. Markup hints only weight that score. Pages are processed independently, so extraction takes a single pass
with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from tradegrain.llm import markup
from tradegrain.llm.batches import map_texts
from tradegrain.llm.html_blocks import HEADING_TAGS, Block, Element, Page, parse_page

_PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？،؟।]")

# Ratio multipliers for paths outside the marked article or far from the title, when the page has one.
_OUTSIDE_ARTICLE_WEIGHT = 0.02
_FAR_FROM_TITLE_WEIGHT = 0.25

# Links inside the article are kept if they do not exceed this fraction of its text.
_LINK_DENSITY_THRESHOLD = 0.5


class PathRatios(NamedTuple):
    """Counts of non-link characters and punctuation marks for a path, in total and per parent element."""

    text: float
    punctuation: float
    text_per_parent: float
    punctuation_per_parent: float

    def times(self, weight: float) -> PathRatios:
        """Multiply every ratio by ``weight``."""
        return PathRatios(*[weight * ratio for ratio in self])

    def at_least(self, other: PathRatios | None) -> PathRatios:
        """Return the element-wise maximum with ``other``, if given."""
        return PathRatios(*map(max, self, other)) if other else self

    def fused(self) -> float:
        """Return the geometric mean of the ratios."""
        return math.prod(self) ** (1 / len(self))


class TagPath(NamedTuple):
    """Blocks that share a tag path, with their ratios and link density."""

    blocks: list[Block]
    ratios: PathRatios
    link_share: float

    @property
    def leaf(self) -> Element:
        """The element containing the path's first block."""
        return self.blocks[0].element


def extract_main_text(html: Column | str, threshold: float = 0.6) -> Column:
    """Extract a page's article text as whitespace-normalized blocks, joined by newlines in document order.

    A path is selected if its score is at least ``threshold`` times the page's best, so tied paths are all selected.
    A line break ends a block. Null, empty and boilerplate-only pages return an empty string. A container that starts
    with a heading such as "Comments" or "Related articles" is boilerplate regardless of its position.

    Pages are parsed in full at any length or depth. The result depends only on the row's HTML, so duplicate rows get
    the same text, other columns are ignored and an empty table stays empty.
    """
    return map_texts(
        html,
        lambda pages: pa.array(
            [extract(page, threshold) for page in pages], pa.string()
        ),
        "string",
    )


def extract(html: str, threshold: float = 0.6) -> str:
    """Extract the main text of a single page. See ``extract_main_text``.

    Each path gets two scores. The strict score penalizes links and stops styled insets from inheriting ratios. The
    lenient score does neither, and applies between the first and last selected paragraph and inside ``article`` tags.
    """
    page = parse_page(html, markup.has_telling_name)
    weights = markup.markup_weights(page)
    paths = group_by_tag_path(page, weights)
    content_paths = [
        path for path in paths if weights[path.leaf] > markup.BOILERPLATE_WEIGHT
    ]
    titles = (
        block
        for path in content_paths
        if path.leaf.tag == "h1"
        for block in path.blocks
    )
    title = next((block for block in titles if block.linked < len(block.text)), None)
    tree = _SmoothingTree(
        page, weights, paths, _weight_by_position(page, paths, content_paths, title)
    )
    strict_scores = [
        score * _link_weight(path)
        for score, path in zip(tree.scores(shut_out=_is_inset), paths)
    ]
    best_score = max(
        (
            score
            for score, path in zip(strict_scores, paths)
            if weights[path.leaf] > markup.BOILERPLATE_WEIGHT
        ),
        default=0,
    )
    if not best_score:
        return ""

    selected = {
        block
        for path, score in zip(paths, strict_scores)
        if score >= threshold * best_score
        for block in path.blocks
    }
    body_indices = [
        i
        for i, block in enumerate(page.blocks)
        if block in selected and block.element.tag not in HEADING_TAGS
    ]
    body_blocks = set(
        page.blocks[body_indices[0] : body_indices[-1]] if body_indices else ()
    )
    max_link_chars = _LINK_DENSITY_THRESHOLD * sum(
        len(block.text) for block in selected
    )
    for path, score in zip(paths, tree.scores(shut_out=lambda box: False)):
        if (
            score >= threshold * best_score
            and sum(block.linked for block in path.blocks) <= max_link_chars
        ):
            selected.update(
                block
                for block in path.blocks
                if block in body_blocks or tree.articles[block.element]
            )
    # The title is often in a separate wrapper just above the body text.
    body_ancestors = set(
        islice(tree.containers[strict_scores.index(best_score)].lineage(), 3)
    )
    if title and any(
        box.parent and box in body_ancestors
        for box in islice(title.element.lineage(), 1, 3)
    ):
        selected.add(title)
    return "\n".join(block.text for block in page.blocks if block in selected)


def group_by_tag_path(page: Page, weights: Mapping[Element, float]) -> list[TagPath]:
    """Group blocks by tag path. Link-heavy blocks outside paragraphs and prose lists are grouped separately."""
    path_ids: dict[tuple, int] = {}
    element_paths = page.handed_down(
        -1,
        lambda parent_id, box: path_ids.setdefault(
            (parent_id, box.step(), weights[box]), len(path_ids)
        ),
    )
    link_excess = page.totals(
        (block.element, 2 * block.linked - len(block.text)) for block in page.blocks
    )
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        leaf = block.element
        in_prose = leaf.tag == "p" or (
            leaf.tag == "li" and link_excess[leaf.parent] <= 0
        )
        blocks_by_path[
            element_paths[leaf], not in_prose and 2 * block.linked > len(block.text)
        ].append(block)
    return list(map(_aggregate_blocks, blocks_by_path.values()))


def _aggregate_blocks(blocks: list[Block]) -> TagPath:
    total_chars = sum(len(block.text) for block in blocks)
    link_chars = sum(block.linked for block in blocks)
    text_chars = total_chars - link_chars
    n_parents = len({block.element.parent for block in blocks})
    # Add one punctuation mark per 200 characters so that unpunctuated text does not score zero.
    n_punct = (
        sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
        + text_chars / 200
    )
    return TagPath(
        blocks,
        PathRatios(text_chars, n_punct, text_chars / n_parents, n_punct / n_parents),
        link_chars / total_chars,
    )


def _weight_by_position(
    page: Page, paths: list[TagPath], content_paths: list[TagPath], title: Block | None
) -> list[PathRatios]:
    """Return each path's ratios, down-weighted if it is outside the marked article or relatively far from the title."""
    title_ancestors = set(title.element.parent.lineage()) if title else set()
    shared_depth = page.handed_down(
        0, lambda inherited, box: inherited + (box in title_ancestors)
    )
    in_article = page.handed_down(
        False, lambda inherited, box: inherited or markup.marks_article(box)
    )
    body_paths = [
        path
        for path in content_paths
        if path.ratios.text > 0 and path.leaf.tag not in HEADING_TAGS
    ]
    max_depth = max(
        (
            shared_depth[path.leaf]
            for path in body_paths
            if path.ratios.text >= markup.MAX_BYLINE_LENGTH
        ),
        default=0,
    )
    outside_weight = (
        _OUTSIDE_ARTICLE_WEIGHT
        if any(in_article[path.leaf] for path in body_paths)
        else 1
    )

    def get_weight(leaf: Element) -> float:
        return (1 if in_article[leaf] else outside_weight) * (
            1 if shared_depth[leaf] >= max_depth else _FAR_FROM_TITLE_WEIGHT
        )

    return [path.ratios.times(get_weight(path.leaf)) for path in paths]


class _SmoothingTree:
    """Maximum filter in which a path inherits the ratios of any path whose container or ``article`` encloses it."""

    def __init__(
        self,
        page: Page,
        weights: Mapping[Element, float],
        paths: list[TagPath],
        ratios: list[PathRatios],
    ):
        self._page = page
        self._weights = weights
        self._paths = paths
        self._ratios = ratios
        self._meetings: dict[tuple[Element, Element], Element] = {}
        self._offered: dict[Element, PathRatios] = {}
        self.articles = page.handed_down(
            None, lambda inherited, box: box if box.tag == "article" else inherited
        )
        self.containers = list(map(self._container, paths))
        for path, path_ratios, container in zip(paths, ratios, self.containers):
            for box in {container, self.articles[container] or container}:
                relative_weight = min(weights[path.leaf] / weights[box], 1)
                self._offered[box] = path_ratios.times(relative_weight).at_least(
                    self._offered.get(box)
                )

    def scores(self, shut_out: Callable[[Element], bool]) -> list[float]:
        """Return each path's smoothed, weighted score. Elements matching ``shut_out`` inherit no ancestor ratios."""

        def propagate_ratios(
            inherited: PathRatios | None, box: Element
        ) -> PathRatios | None:
            local_ratios = self._offered.get(box)
            return (
                inherited.at_least(local_ratios)
                if inherited and not shut_out(box)
                else local_ratios
            )

        propagated = self._page.handed_down(None, propagate_ratios)
        leaves = (path.leaf for path in self._paths)
        return [
            self._weights[leaf] * ratios.at_least(propagated[leaf]).fused()
            for leaf, ratios in zip(leaves, self._ratios)
        ]

    def _container(self, path: TagPath) -> Element:
        """Return the lowest common ancestor of a path's blocks that can also contain other blocks."""
        leaf = path.leaf
        pair = (path.leaf, path.blocks[-1].element)
        visited = []
        while pair[0] is not pair[1] and pair not in self._meetings:
            visited.append(pair)
            pair = pair[0].parent, pair[1].parent
        common_ancestor = self._meetings.get(pair, pair[0])
        self._meetings.update(dict.fromkeys(visited, common_ancestor))
        is_multiline = len(path.blocks) > 1 and leaf.tag != "p"
        is_container = (
            is_multiline or leaf.child_tags or leaf.tag in ("html", "article", "main")
        )
        return (
            leaf.parent
            if common_ancestor is leaf and not is_container
            else common_ancestor
        )


def _is_inset(box: Element) -> bool:
    """Return whether an element is a styled, text-only ``div`` with paragraph siblings, such as a teaser."""
    if (
        box.tag != "div"
        or not box.classes
        or markup.marks_article(box)
        or markup.words(box) & markup.LEAD_WORDS
    ):
        return False
    return "p" in box.parent.child_tags and box.child_tags <= {
        "p",
        "div",
        "h3",
        "h4",
        "h5",
        "h6",
    }


def _link_weight(path: TagPath) -> float:
    """Return a weight that falls from 1 to 0 as link density rises from 50% to 100%. Linked titles are exempt."""
    return 1 if path.leaf.tag == "h1" else min(2 * (1 - path.link_share), 1)
