"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and few links. Each node gets a link-adjusted text density, and the node with
the highest sum of child densities is the main content node. The minimum density on the path from that node to the
body is the threshold for including sibling blocks. Boilerplate identified by the markup, such as menus, ads, notices
and comments, counts as link text and is never returned. Because a short article can be less dense than the comments
below it, the search is restricted to the section under the title when there is a clear one.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column

from tillhouse.llm.page_tree import (
    HEADING_TAGS,
    LINE_TAG,
    TEXT_BLOCK_TAGS,
    Node,
    parse_page,
)
from tillhouse.llm.workers import map_texts

# Tags, and words in a class, id or role attribute, that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "foot footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice overlay pager "
    "pagination popup promo recommended related replies reply respond responses search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Names with one of these before the last word, such as "has-sidebar" or "tag-cookies", describe the page and are ignored.
MODIFIER_WORDS = frozenset("category has is no tag with without".split())

# A header nested under one of these tags or names is a section header rather than the site header.
SECTION_TAGS = frozenset("article main section".split())
SECTION_WORDS = frozenset("article entry post story".split())

# A block with multiple links is a menu if at least this fraction is link text. So is a div with only link text.
MENU_LINK_RATIO = 0.7

# An unlabeled sibling continues the article if its density sum is at least this fraction of the maximum.
CONTINUATION_RATIO = 0.3

# A block under the title with less than this fraction of the maximum density sum is treated as the site name and tagline.
TITLED_RATIO = 0.25

_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def extract_main_text(html: Column | str) -> Column:
    """Extract the article text, one line per block or line break, with HTML entities decoded and whitespace collapsed.

    Null, empty and boilerplate-only pages return an empty string. Malformed markup is parsed much as a browser
    would parse it, and there is no limit on page length or nesting depth.
    """
    return map_texts(
        lambda pages: pa.array(map(extract, pages.to_pylist()), pa.string()),
        "string",
        html,
    )


def extract(html: str) -> str:
    """Extract the article text of a single page. See ``extract_main_text``."""
    extractor = _ContentExtractor(parse_page(html.removeprefix("﻿")))
    return "\n".join(
        line
        for root in sorted(extractor.article_parts())
        for line in extractor.lines(root)
    )


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, penalized by the link ratios of characters and tags. Zero divisors are treated as 1."""
    if not chars:
        return 0.0
    tags, link_chars, links, non_link_chars = (
        max(count, 1) for count in (tags, link_chars, links, chars - link_chars)
    )
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(max(chars / link_chars * tags / links, 1.0), base)


@dataclass(slots=True)
class _NodeStats:
    """Aggregate counts, flags and derived densities for a node's subtree."""

    chars: int
    tags: int
    link_chars: int
    links: int
    heading_chars: int = 0
    has_title: bool = False
    has_main: bool = False
    excluded: bool = False
    has_surroundings: bool = False
    density: float = 0.0
    density_sum: float = 0.0


class _ContentExtractor:
    def __init__(self, nodes: list[Node]) -> None:
        self._nodes = nodes
        self._texts = [
            b" ".join("".join(node.parts).encode().split()).decode().strip()
            for node in nodes
        ]
        self._measures = [
            _NodeStats(
                len(text), node.tags, min(node.link_chars, len(text)), node.links
            )
            for node, text in zip(nodes, self._texts)
        ]
        self._count()
        self._exclude_surroundings()
        self._weigh()

    def article_parts(self) -> Iterator[int]:
        """Yield the root indices of the subtrees that make up the article."""
        main_index = self._heart()
        path = [main_index]
        while path[-1]:
            path.append(self._nodes[path[-1]].parent)
        threshold = min(self._measures[index].density for index in path)

        # An enclosing <article> element defines the article's extent, so include its short lines too.
        article_level = next(
            (
                level
                for level, index in enumerate(path)
                if self._nodes[index].tag == "article"
            ),
            None,
        )
        if article_level is not None:
            yield path[article_level]
            return
        yield from [main_index] if main_index else self._loose_parts()
        for path_child, parent in pairwise(path):
            parent_has_title = parent > 0 and self._is_titled(parent)
            siblings = (
                child for child in self._children(parent) if child != path_child
            )
            yield from (
                child
                for child in siblings
                if self._joins(
                    child, path_child, main_index, threshold, parent_has_title
                )
            )

    def lines(self, root: int) -> Iterator[str]:
        """Return the text lines of a subtree, excluding boilerplate."""
        indices = range(root, self._nodes[root].end)
        return (
            self._texts[i]
            for i in indices
            if self._texts[i] and not self._measures[i].excluded
        )

    def _heart(self) -> int:
        """Find the main content node: the container with the highest density sum, under the article title if any."""
        page_densest = self._densest(0)
        best, index = None, 1
        while index < len(self._nodes):
            is_titled_article = (
                self._nodes[index].tag == "article" and self._measures[index].has_title
            )
            if self._measures[index].excluded or not (
                is_titled_article or self._is_titled(index)
            ):
                index += 1
                continue
            stats = self._measures[index]
            candidate = self._densest(index)
            is_eligible = is_titled_article or self._sum(
                candidate
            ) >= TITLED_RATIO * self._sum(page_densest)
            if (
                is_eligible
                and stats.heading_chars < stats.chars
                and (best is None or self._sum(candidate) > self._sum(best))
            ):
                best = candidate
            index = self._nodes[index].end
        main_index = page_densest if best is None else best
        while self._nodes[main_index].tag in TEXT_BLOCK_TAGS:
            main_index = self._nodes[main_index].parent
        return main_index

    def _loose_parts(self) -> list[int]:
        """Return the body's children from the first paragraph to the last, for articles placed directly in the body."""
        children = list(self._children(0))
        text_blocks = [
            child
            for child in children
            if self._is_text(child) and self._measures[child].density
        ]
        if not text_blocks or sum(
            self._measures[child].density for child in text_blocks
        ) < CONTINUATION_RATIO * self._sum(0):
            return children
        first = text_blocks[0]
        last = (
            text_blocks[-1]
            if self._nodes[text_blocks[-1]].tag not in HEADING_TAGS
            else children[-1]
        )
        return [child for child in children if first <= child <= last]

    def _joins(
        self,
        index: int,
        path_child: int,
        main_index: int,
        threshold: float,
        parent_has_title: bool,
    ) -> bool:
        """Return whether a sibling of ``path_child`` belongs to the article as a heading, text block or section."""
        node = self._nodes[index]
        stats = self._measures[index]
        path_node = self._nodes[path_child]
        if stats.heading_chars == stats.chars:
            return (
                index < path_child
                and not stats.link_chars
                and (path_child == main_index or node.parent > 0)
            )
        child_tags = {self._nodes[child].tag for child in self._children(index)}
        is_prose_only = (
            "p" in child_tags
            and child_tags <= TEXT_BLOCK_TAGS
            and not stats.has_surroundings
        )
        if parent_has_title and is_prose_only and node.tag == path_node.tag:
            return True
        if stats.density < threshold:
            return False
        if self._is_text(index) and node.tag != "tr":
            return node.parent > 0
        is_dense_content = (
            not stats.has_surroundings
            and stats.density_sum >= CONTINUATION_RATIO * self._sum(main_index)
        )
        is_continuation = node.tag == "section" or (
            node.label == path_node.label and (bool(node.label) or is_dense_content)
        )
        return node.tag == path_node.tag and is_continuation

    def _is_titled(self, index: int) -> bool:
        """Return whether a node has body text and a heading-only child that contains the page title and no link text."""
        stats = self._measures[index]
        children = (self._measures[child] for child in self._children(index))
        titles = (
            child
            for child in children
            if child.has_title and child.heading_chars == child.chars
        )
        has_text = stats.has_title and stats.heading_chars < stats.chars
        return has_text and any(
            not title.excluded and not title.link_chars for title in titles
        )

    def _is_text(self, index: int) -> bool:
        return (
            self._nodes[index].tag in TEXT_BLOCK_TAGS
            or self._nodes[index].tag == LINE_TAG
        )

    def _densest(self, root: int) -> int:
        return max(range(root, self._nodes[root].end), key=self._sum)

    def _sum(self, index: int) -> float:
        return self._measures[index].density_sum

    def _children(self, parent: int) -> Iterator[int]:
        child = parent + 1
        while child < self._nodes[parent].end:
            yield child
            child = self._nodes[child].end

    def _count(self) -> None:
        for node, stats in zip(self._nodes[:0:-1], self._measures[:0:-1]):
            if node.tag in HEADING_TAGS:
                stats.heading_chars = stats.chars
            stats.has_title |= node.tag == "h1"
            stats.has_main |= node.tag == "main"
            parent_stats = self._measures[node.parent]
            parent_stats.chars += stats.chars
            parent_stats.tags += stats.tags + (node.tag != LINE_TAG)
            parent_stats.link_chars += stats.link_chars
            parent_stats.links += stats.links
            parent_stats.heading_chars += stats.heading_chars
            parent_stats.has_title |= stats.has_title
            parent_stats.has_main |= stats.has_main

    def _exclude_surroundings(self) -> None:
        """Mark menus and boilerplate as excluded. Wrappers of the whole article are exempt, regardless of tag or label."""
        in_section = [False] * len(self._nodes)
        for index, (node, stats) in enumerate(
            zip(self._nodes[1:], self._measures[1:]), start=1
        ):
            words = _label_words(node.label)
            in_section[index] = (
                in_section[node.parent]
                or node.tag in SECTION_TAGS
                or not SECTION_WORDS.isdisjoint(words)
            )
            is_boilerplate = (
                node.tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)
            )
            is_boilerplate |= not in_section[index] and (
                node.tag == "header" or "header" in words
            )
            wraps_article = stats.has_main or (
                stats.has_title and 2 * stats.chars > self._measures[0].chars
            )
            is_menu = (
                node.tag not in ("p", LINE_TAG)
                and stats.links > 1
                and stats.link_chars >= MENU_LINK_RATIO * stats.chars
            )
            is_menu |= (
                node.tag == "div"
                and 0 < stats.chars == stats.link_chars
                and not stats.heading_chars
            )
            is_menu &= not stats.has_title
            stats.excluded = self._measures[node.parent].excluded or (
                (is_boilerplate or is_menu) and not wraps_article
            )

    def _weigh(self) -> None:
        noise_counts = [
            stats.link_chars if node.tag == LINE_TAG else 0
            for node, stats in zip(self._nodes, self._measures)
        ]
        for index in range(len(self._nodes) - 1, 0, -1):
            stats, parent = self._measures[index], self._nodes[index].parent
            noise_counts[parent] += (
                stats.chars if stats.excluded else noise_counts[index]
            )
            self._measures[parent].has_surroundings |= stats.has_surroundings or (
                stats.excluded and stats.chars > 0
            )
        page_noise_ratio = noise_counts[0] / max(self._measures[0].chars, 1)
        for node, stats, noise_chars in zip(self._nodes, self._measures, noise_counts):
            if not stats.excluded:
                stats.density = composite_density(
                    stats.chars, stats.tags, noise_chars, stats.links, page_noise_ratio
                )
            if node.parent >= 0:
                self._measures[node.parent].density_sum += stats.density


def _label_words(label: str) -> set[str]:
    tokenized_names = (
        [word.lower() for word in _LABEL_WORD_PATTERN.findall(name)]
        for name in label.split()
    )
    return {
        word
        for words in tokenized_names
        if MODIFIER_WORDS.isdisjoint(words[:-1])
        for word in words
    }
