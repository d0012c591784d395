"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, "CETR", WWW 2010).

Parser events are converted to lines. The ratios of all lines, regardless of markup, are smoothed and split into two
clusters. The content region is where the high-density cluster is concentrated: a container element or, if the page has
none, the highest-weight runs of dense lines. Extracting the whole region preserves the headings and short paragraphs
that a per-line threshold would drop.

Ratios cannot distinguish an article from a long comment or ad, so elements marked up as such are then removed from the
cluster and the region. A suspect class or id alone never removes prose or an ancestor of the region.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from panelcast.llm.page_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Element,
    Line,
    PrefixSums,
    parse_page,
)
from panelcast.llm.page_roles import Role, element_role

# Factor that boosts the weight of dense text under the title and penalizes text inside a form or suspect element.
TITLE_BONUS = 4
# Minimum weight, as a fraction of the highest weight, for neighboring text to be included in the article.
SIBLING_SHARE = 0.25
# A menu has at least MENU_LINKS consecutive links, averaging at most MENU_LINK_CHARS characters each.
MENU_LINKS = 3
MENU_LINK_CHARS = 80


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray, weights: np.ndarray | float = 1.0) -> float:
    """Split values into the two clusters that minimize weighted variance and return the upper cluster's minimum."""
    if len(values) == 1:
        return values[0]
    order = np.argsort(values)
    sorted_values = values[order]
    weights = np.broadcast_to(weights, values.shape)[order]
    cum_weights = np.cumsum(weights)
    deviations = np.cumsum(
        weights * (sorted_values - weights @ sorted_values / cum_weights[-1])
    )
    return sorted_values[
        np.argmax(
            deviations[:-1] ** 2 / (cum_weights * (cum_weights[-1] - cum_weights))[:-1]
        )
        + 1
    ]


class LineClusters:
    """Clusters lines by text density. ``solid`` holds the ``dense`` lines that qualify even without smoothing."""

    def __init__(self, lines: list[Line], sigma: float) -> None:
        self._ratios = np.log1p(
            [line.prose_chars / max(line.tags, 1) for line in lines]
        )
        # Smoothing boosts short lines among long ones, but must not penalize an isolated paragraph between menus.
        self._density = np.maximum(gaussian_smooth(self._ratios, sigma), self._ratios)
        self.dense: set[Line] = set()
        self.solid: set[Line] = set()
        self.split(lines)

    def split(self, lines: list[Line]) -> None:
        """Cluster the given lines on their own, unless one is already dense. This detects very short articles."""
        if lines and self.dense.isdisjoint(lines):
            indices = [line.number for line in lines]
            # Weight lines by length; otherwise a long table would be split in two and half of it labeled dense.
            threshold = cluster_threshold(
                self._density[indices], np.sqrt([len(line.text) for line in lines])
            )
            self.dense.update(
                itertools.compress(lines, self._density[indices] >= threshold)
            )
            self.solid.update(
                itertools.compress(lines, self._ratios[indices] >= threshold)
            )


class _PageMarkup:
    """Page structure inferred from markup: block ``roles``, boilerplate blocks (``furniture``) and ``menus``."""

    def __init__(self, blocks: list[Element], lines: list[Line]) -> None:
        self.blocks, self.lines = blocks, lines
        self.roles = {block: self._role(block) for block in blocks}
        self.menus = self._menu_lines()
        self.in_article = self.within(lambda block: self.roles[block] is Role.ARTICLE)
        self.furniture = self._furniture()
        self.containers = {blocks[0]: blocks[0]}
        for block in blocks[1:]:
            is_layout_cell = block.tag == "td" and block.end - block.first > 1
            is_part = (
                block.tag in PROSE_TAGS
                or self.roles[block] is Role.HEADER
                or block.tag in TABLE_TAGS
            )
            self.containers[block] = (
                self.containers[block.parent]
                if is_part and not is_layout_cell
                else block
            )

    def within(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the non-root blocks that match ``predicate``, along with their descendants."""
        matched: set[Element] = set()
        for block in self.blocks[1:]:
            if block.parent in matched or predicate(block):
                matched.add(block)
        return matched

    def is_whole_page(self, block: Element) -> bool:
        """Return whether a block spans every line and is not an ``article`` or ``main`` element."""
        return block.end - block.first == len(self.lines) and block.tag not in (
            "article",
            "main",
        )

    def _role(self, block: Element) -> Role:
        if block.tag in HEADING_TAGS:
            role = element_role(block.tag, block.classes, "")
            return role if role > Role.HEADER and block.tag != "h1" else Role.PLAIN
        first_line = self.lines[block.first] if block.first < block.end else None
        has_subheading = (
            first_line and first_line.is_heading and first_line.block.tag != "h1"
        )
        return element_role(
            block.tag,
            block.classes,
            block.anchor,
            first_line.text if has_subheading else "",
        )

    def _menu_lines(self) -> set[Line]:
        menus: set[Line] = set()
        for are_links, group in itertools.groupby(
            self.lines, lambda line: line.is_link and not line.is_heading
        ):
            run = list(group)
            n_links = sum(line.links for line in run)
            if (
                are_links
                and MENU_LINKS <= n_links
                and sum(len(line.text) for line in run) <= n_links * MENU_LINK_CHARS
            ):
                menus.update(run)
        return menus

    def _furniture(self) -> set[Element]:
        """Return the boilerplate blocks.

        Layout names such as 'right-sidebar' also appear on wrappers that hold the title and most of the prose, so those
        wrappers are not treated as boilerplate.
        """
        menu_counts = PrefixSums(line in self.menus for line in self.lines)
        main = next(
            (block for block in self.blocks if block.tag == "main"), self.blocks[0]
        )
        main_lineage = set(main.lineage())

        def is_page_header(block: Element) -> bool:
            if self.roles[block] is not Role.HEADER or block.parent.tag in (
                "article",
                "section",
            ):
                return False
            precedes_prose = any(
                line.block.tag == "p" for line in self.lines[block.end : block.end + 1]
            )
            return menu_counts[block] > 0 or not (
                block.parent in self.in_article
                or (block.parent.parent and precedes_prose)
            )

        boilerplate = self.within(
            lambda block: block not in main_lineage
            and (self.roles[block] >= Role.FURNITURE or is_page_header(block))
        )
        prose_chars = PrefixSums(
            line.prose_chars * (line.block not in boilerplate) for line in self.lines
        )
        subtitle_counts = PrefixSums(
            line.block.tag == "h2" and line.block not in boilerplate
            for line in self.lines
        )
        title_counts = PrefixSums(
            line.block.tag == "h1"
            and line.block not in boilerplate
            and next_line not in self.menus
            for line, next_line in itertools.zip_longest(self.lines, self.lines[1:])
        )

        def is_wrapper(block: Element) -> bool:
            has_title = (
                title_counts[block] if title_counts.page else subtitle_counts[block]
            )
            return block in main_lineage or (
                has_title
                and (
                    block.tag == "article" or 2 * prose_chars[block] > prose_chars.page
                )
            )

        return boilerplate | self.within(
            lambda block: self.roles[block] is Role.LAYOUT and not is_wrapper(block)
        )


class _ArticleExtractor:
    """Extracts the article from the ``lines`` that remain after removing a page's boilerplate and menus."""

    def __init__(
        self, lines: list[Line], markup: _PageMarkup, clusters: LineClusters
    ) -> None:
        self.lines = lines
        self.markup = markup
        self.clusters = clusters
        self.titled = self._titled_containers()
        clusters.split([line for line in lines if line.prose_chars])
        clusters.split(
            [
                line
                for line in lines
                if line.prose_chars and self._container(line) in self.titled
            ]
        )
        self.weights: Counter[Element] = Counter()
        for line in lines:
            self.weights[self._container(line)] += self._weight(line)

    def found(self) -> list[Line]:
        """Return the lines of the article."""
        core = self._core()
        first_line = next(
            line
            for line in self.lines
            if self._container(line) is core and self._weight(line)
        )
        title = self._title_above(first_line)
        region = self._widened(core, title)
        start = min(region.first, (title or first_line).number)
        lines = [line for line in self.lines if start <= line.number < region.end]
        if self.markup.is_whole_page(region):
            lines = self._heavy_runs(lines)
        lines = self._without_extras(lines, core)
        return self._detached_title(lines) + lines

    def _container(self, line: Line) -> Element:
        return self.markup.containers[line.block]

    def _weight(self, line: Line) -> int:
        return line.prose_chars * (line in self.clusters.dense)

    def _titled_containers(self) -> set[Element]:
        """Return the containers of each title and the text after it, plus the body's if that text is only a lead."""
        headings = [line for line in self.lines if line.is_heading]
        top_heading = min(headings, key=lambda line: line.block.tag, default=None)
        titled: set[Element] = set()
        for i, line in enumerate(self.lines):
            if line is top_heading or line.block.tag == "h1":
                current, *following = map(self._container, self.lines[i : i + 3])
                titled.update(
                    [current, *following[:1]],
                    (body for body in following[1:] if body.end - body.first > 2),
                )
        return titled

    def _core(self) -> Element:
        """Return the container with the highest dense-text score. Article markup only breaks ties."""
        titled_counts = PrefixSums(
            self._container(line) in self.titled for line in self.markup.lines
        )
        roles = self.markup.roles
        penalized = self.markup.within(
            lambda block: roles[block] in (Role.SUSPECT, Role.FORM)
            and not titled_counts[block]
        )

        def score(block: Element) -> tuple[float, bool]:
            exponent = (block in self.titled) - (block in penalized)
            return (
                self.weights[block] * TITLE_BONUS**exponent,
                block in self.markup.in_article,
            )

        return max(self.weights, key=score)

    def _title_above(self, first_line: Line) -> Line | None:
        """Search back from ``first_line`` to the previous menu for the nearest h1, else the first top-level heading."""
        preceding = reversed(self.markup.lines[: first_line.number + 1])
        candidates = itertools.takewhile(
            lambda line: line not in self.markup.menus, preceding
        )
        headings = [
            line
            for line in candidates
            if line.is_heading and line.block not in self.markup.furniture
        ]
        top_heading = min(
            reversed(headings), key=lambda line: line.block.tag, default=None
        )
        return next((line for line in headings if line.block.tag == "h1"), top_heading)

    def _widened(self, core: Element, title: Line | None) -> Element:
        """Expand ``core`` to its enclosing ``article``, or else to the block with its title and remaining sections."""
        if article := next(
            (block for block in core.lineage() if block.tag == "article"), None
        ):
            return article
        dense_chars = PrefixSums(
            self._weight(line) * (line.block not in self.markup.furniture)
            for line in self.markup.lines
        )
        sibling_counts = Counter(
            (block.parent, block.tag, block.classes)
            for block in self.markup.blocks
            if dense_chars[block]
        )

        def should_expand_to(parent: Element, region: Element) -> bool:
            has_similar_sibling = sibling_counts[parent, region.tag, region.classes] > 1
            if (parent.first, parent.end) == (region.first, region.end):
                return True
            if region.tag == "section" and (
                has_similar_sibling or self.weights[parent]
            ):
                return True
            if title and region.first <= title.number:
                return False
            adds_title = (
                title
                and parent.first <= title.number
                and not self.markup.is_whole_page(parent)
            )
            return (
                has_similar_sibling
                or adds_title
                or self.weights[parent] >= SIBLING_SHARE * self.weights[core]
            )

        region = core
        while (
            region.parent
            and region.tag != "main"
            and should_expand_to(region.parent, region)
        ):
            region = region.parent
        return region

    def _heavy_runs(self, lines: list[Line]) -> list[Line]:
        """Return the lines from the first to the last high-weight dense run. Paragraphs extend a run; menus end it."""
        solid_blocks = {line.block for line in lines if line in self.clusters.solid}
        cum_menu_counts = list(
            itertools.accumulate(
                line in self.markup.menus for line in self.markup.lines
            )
        )

        def is_text(line: Line) -> bool:
            return (
                line.block.tag in PROSE_TAGS
                or line.block.tag in TABLE_TAGS
                or line.block in solid_blocks
            )

        def get_run_id(line: Line) -> int | None:
            return (
                cum_menu_counts[line.number]
                if line in self.clusters.dense or is_text(line)
                else None
            )

        runs = [
            list(run)
            for run_id, run in itertools.groupby(lines, get_run_id)
            if run_id is not None
        ]
        weights = [sum(map(self._weight, run)) for run in runs]
        min_weight = SIBLING_SHARE * max(weights)
        selected_lines = [
            line
            for run, weight in zip(runs, weights)
            if weight >= min_weight
            for line in run
        ]
        text_lines = [
            line for line in selected_lines if is_text(line)
        ] or selected_lines
        return [
            line
            for line in lines
            if text_lines[0].number <= line.number <= text_lines[-1].number
        ]

    def _without_extras(self, lines: list[Line], core: Element) -> list[Line]:
        """Filter out forms, bylines, bare links and suspect blocks without prose, along with their headings."""
        roles = self.markup.roles
        solid = self.clusters.solid
        all_lines = self.markup.lines

        def is_prose(line: Line) -> bool:
            has_content_tag = (
                line.block.tag in PROSE_TAGS or line.block.tag in TABLE_TAGS
            )
            return not line.is_heading and (
                line in solid or (has_content_tag and line not in self.markup.menus)
            )

        prose_counts = PrefixSums(map(is_prose, all_lines))
        heading_counts = PrefixSums(line.is_heading for line in all_lines)
        title_counts = PrefixSums(line.block.tag == "h1" for line in all_lines)
        core_lineage = set(core.lineage())

        def should_exclude(block: Element) -> bool:
            has_text = (
                prose_counts[block]
                or title_counts[block]
                or heading_counts[block] == block.end - block.first
            )
            return roles[block] is Role.FORM or (
                roles[block] is Role.SUSPECT and not has_text
            )

        excluded = self.markup.within(
            lambda block: block not in core_lineage and should_exclude(block)
        )
        headers = self.markup.within(
            lambda block: block not in core_lineage and roles[block] is Role.HEADER
        )

        def should_keep(line: Line) -> bool:
            if line.block in headers:
                return line.is_heading or line in solid
            is_bare_link = (
                line.is_link
                and line.block.tag not in PROSE_TAGS
                and line.block.tag not in TABLE_TAGS
            )
            return (
                not is_bare_link
                or line.block is core
                or len(line.text) > MENU_LINK_CHARS
            )

        content = [
            line for line in lines if line.block not in excluded and should_keep(line)
        ]
        while (
            len(content) > 1
            and content[-1].is_heading
            and content[-1].number + 1 < self._container(content[-1]).end
        ):
            content.pop()
        return content

    def _detached_title(self, lines: list[Line]) -> list[Line]:
        """Return the last h1 before the article, if the article has no h1 and does not start with a heading."""
        if (
            not lines
            or lines[0].is_heading
            or any(line.block.tag == "h1" for line in lines)
        ):
            return []
        return [
            line
            for line in self.lines
            if line.block.tag == "h1" and line.number < lines[0].number
        ][-1:]


def extract_page_text(html: str | None, sigma: float = 1.0) -> str:
    """Extract a page's article text, one block per line, or '' if it has none. ``sigma`` is measured in lines."""
    blocks, lines = parse_page(html or "")
    if not lines:
        return ""
    clusters = LineClusters(lines, sigma)
    markup = _PageMarkup(blocks, lines)
    lines = [
        line
        for line in lines
        if line.block not in markup.furniture and line not in markup.menus
    ]
    if not any(line.prose_chars for line in lines):
        return ""
    return "\n".join(
        line.text for line in _ArticleExtractor(lines, markup, clusters).found()
    )


def extract_main_text(pages_df: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add a ``text`` column with the main content of each page's ``html``, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed. Character references
    are decoded, whitespace within a block is collapsed to one space, and blocks are joined with newlines.

    Null or empty HTML yields empty text, and pages are parsed in full regardless of length or nesting depth. Ties go to
    the first region. Duplicate rows and other columns are preserved, and an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py(), sigma) for page in html], pa.string()
        )

    return pages_df.withColumn("text", extract(make_valid_utf8("html")))
