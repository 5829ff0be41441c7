"""Extract the main content of a web page using line-block text density.

Stripping the markup produces one line per text block. Layout containers are separated by blank lines, and boilerplate
elements are dropped. Line lengths are summed over a sliding window: the sum rises where body text begins and falls to
zero where it ends, and the dense region between those points is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from chatterscope.llm.tasks import make_arrow_udf, to_utf8_bytes

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset("article body center div main td".split())
_BLOCK_TAGS = (_BOILERPLATE_TAGS | _CONTAINER_TAGS).union(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol".split(),
    "p pre section summary table th tr ul".split(),
)

# Class, id and role keywords that indicate boilerplate. Layout modifiers such as "has-sidebar" are exempt.
_BOILERPLATE_NAMES = re.compile(
    r"(?:^|[-_])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog"
    r"|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|share"
    r"|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[-_0-9])"
)
_LAYOUT_NAMES = re.compile(r"(?:^|[-_])(?:category|has|layout|no|tag|with)(?:$|[-_])")
_HEADER_NAMES = re.compile(r"(?:^|[-_])header$")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Line(NamedTuple):
    """A block's text, its length excluding links, its container's path hash, and whether it is marked as content."""

    text: str = ""
    length: int = 0
    container: int = 0
    marked: bool = False


class _OpenElement(NamedTuple):
    """An open element. ``frame`` is the id of its innermost container (possibly itself); ``kind`` hashes that path."""

    tag: str = ""
    hidden_by: str = ""
    in_link: bool = False
    in_article: bool = False
    marked: bool = False
    frame: int = 0
    kind: int = 0
    # The (frame, kind) enclosing the innermost block. Text directly in a container belongs to the parent container.
    home: tuple[int, int] = (0, 0)


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    if (
        tag in _NON_TEXT_TAGS
        or tag in _BOILERPLATE_TAGS
        and not (tag == "header" and in_article)
    ):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if "hidden" in attributes or _INVISIBLE_STYLE.search(attributes.get("style") or ""):
        return True
    names = (
        " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        .lower()
        .split()
    )
    return any(
        _BOILERPLATE_NAMES.search(name) or not in_article and _HEADER_NAMES.search(name)
        for name in names
        if not _LAYOUT_NAMES.search(name)
    )


class _LineExtractor(HTMLParser):
    """HTML parser that collects text lines, inserting ``gap`` blank lines whenever the container changes."""

    def __init__(self, gap: int):
        super().__init__()
        self.lines: list[Line] = []
        self._gap = gap
        self._frames = 0
        self._last_frame = 0
        self._scopes = [_OpenElement()]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._scopes[-1]
            container_id, path_hash = element.home
            if container_id != self._last_frame:
                self.lines += [Line()] * self._gap
            self.lines.append(
                Line(
                    text,
                    max(len(text) - self._linked, element.in_article),
                    path_hash,
                    element.marked,
                )
            )
            self._last_frame = container_id
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag, attrs):
        parent = self._scopes[-1]
        # Implicitly close <p> at the next block, and <li>, <td> or <a> at the next tag of the same type.
        if (
            parent.tag == "p"
            and tag in _BLOCK_TAGS
            and tag != "br"
            or parent.tag == tag
            and tag in ("li", "td", "a")
        ):
            self.handle_endtag(parent.tag)
            parent = self._scopes[-1]
        if tag in _BLOCK_TAGS:
            self.end_line()
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        is_content = tag in ("article", "main") or attributes.get("role") == "main"
        # Some sites wrap the whole page in a form or a misleadingly named div, or never close their menu.
        wrapper_tags = (
            ("form", "header", "nav")
            if tag == "article"
            else ("form", "header", "nav", "div")
        )
        hidden_by = (
            "" if is_content and parent.hidden_by in wrapper_tags else parent.hidden_by
        )
        container_id = parent.frame
        path_hash = parent.kind
        if tag in _CONTAINER_TAGS and not parent.in_article:
            self._frames += 1
            container_id = self._frames
            path_hash = hash((path_hash, tag, attributes.get("class") or self._frames))
        element = _OpenElement(
            tag=tag,
            hidden_by=hidden_by
            or (tag if _is_boilerplate(tag, attributes, parent.in_article) else ""),
            in_link=parent.in_link or tag == "a" and "href" in attributes,
            in_article=parent.in_article or tag == "article",
            marked=parent.marked or is_content,
            frame=container_id,
            kind=path_hash,
            home=(
                (container_id, path_hash)
                if is_content
                else (parent.frame, parent.kind) if tag in _BLOCK_TAGS else parent.home
            ),
        )
        self._scopes.append(element)
        self._open[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open[tag]:
            closed_tag = self._scopes.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        element = self._scopes[-1]
        if not element.hidden_by:
            self._parts.append(data)
            if element.in_link:
                # Count the trailing separator as link text, as in "Home | News".
                self._linked += len(data.strip()) + 3

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)


def strip_markup(html: str, gap: int) -> list[Line]:
    """Parse HTML into text lines. If any are marked as article or main content, blank out all the others."""
    parser = _LineExtractor(gap)
    parser.feed(html)
    parser.close()
    parser.end_line()
    if any(line.marked for line in parser.lines):
        return [line if line.marked else Line() for line in parser.lines]
    return parser.lines


def find_dense_regions(
    lengths: Sequence[int], window: int, threshold: int
) -> Iterator[range]:
    """Yield the line range of each run of non-zero sliding-window sums that reaches ``threshold``.

    The threshold is capped at the peak sum to handle short pages. A region starts at the first non-zero sum of its
    run, so it includes a headline or a short first paragraph.
    """
    window_sums = [
        sum(lengths[max(end - window, 0) : end])
        for end in range(1, len(lengths) + window)
    ]
    threshold = min(threshold, max(window_sums, default=0))
    for has_text, run in groupby(
        range(len(window_sums)), key=lambda i: window_sums[i] > 0
    ):
        indices = list(run)
        if has_text and max(window_sums[i] for i in indices) >= threshold:
            yield range(indices[0], indices[-1] - window + 2)


def main_text(html: str, window: int = 3, threshold: int = 80) -> str:
    """Return the text spanning the largest dense region and all other regions with the same container path."""
    lines = strip_markup(html, window)
    lengths = [line.length for line in lines]
    regions = list(find_dense_regions(lengths, window, threshold))
    if not regions:
        return ""
    largest = max(regions, key=lambda region: sum(lengths[region.start : region.stop]))
    matching = [
        region
        for region in regions
        if lines[region.start].container == lines[largest.start].container
    ]
    return "\n".join(
        line.text for line in lines[matching[0].start : matching[-1].stop] if line.text
    )


def extract_main_text(
    pages: DataFrame, window: int = 3, threshold: int = 80
) -> DataFrame:
    """Add ``text``: the main content of the full ``html``, one line per block, with HTML entities decoded.

    ``window`` is the sliding-window size in lines, and ``threshold`` is the character count a window must reach to be
    dense. Null, empty and boilerplate-only pages return an empty string. Malformed HTML is parsed leniently. Ties for
    the largest region go to the first. Rows are processed independently, without a shuffle.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    extract_udf = make_arrow_udf(
        lambda html: main_text(html.decode(errors="replace"), window, threshold),
        "string",
    )
    return pages.withColumn("text", extract_udf(to_utf8_bytes("html")))
