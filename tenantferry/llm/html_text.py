"""Extract the main text of web pages using the distribution of text over blocks of lines.

Stripping the markup turns a page into a list of lines, many of them blank. The article starts where the text density
in a sliding window of lines rises sharply, and ends where the window is empty (Chen, "General web page text extraction
based on the line-block distribution function", 2010). Lines are derived from tags rather than from the source's line
breaks, so minified and indented pages give the same result.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape
from itertools import chain, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tenantferry.llm.words import iter_text_chunks

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# A trailing slash makes a tag self-closing, unless it is part of an unquoted attribute value.
_SELF_CLOSING = re.compile(r"""(?:[^=]*+=\s*+(?:"[^"]*+"|'[^']*+'|\S*+))*+[^=]*/""")
_LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tags, grouped by how they affect the extracted lines.
_CONTAINER_TAGS = {"article", "center", "div", "main", "td"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_WIDGET_TAGS = {
    "audio",
    "button",
    "canvas",
    "iframe",
    "label",
    "object",
    "script",
    "select",
    "svg",
    "template",
    "video",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dt",
    "dd",
    "caption",
    "figcaption",
    "summary",
}
_GROUPING_TAGS = {
    "address",
    "blockquote",
    "details",
    "dl",
    "fieldset",
    "figure",
    "ol",
    "section",
    "table",
    "th",
    "tr",
    "ul",
}
_BLOCK_TAGS = _CONTAINER_TAGS | _BOILERPLATE_TAGS | _PARAGRAPH_TAGS | _GROUPING_TAGS
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
_TAGS_CLOSED_BY_SIBLING = {"a", "dd", "dt", "li", "td", "th"}

# Words in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion disqus foot footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice
    pager pagination popup promo promotion recommended related replies reply respond share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Boilerplate words that can also be the topic of an article section.
_TOPIC_NAMES = set(
    """advertising alert comment consent cookies copyright disclaimer discussion gdpr notice promotion recommended
    related replies reply share sharing social""".split()
)
# An element containing a headline may wrap the article if it has one of these names and none of _PAGE_HEAD_NAMES.
_WRAPPER_NAMES = {
    "article",
    "container",
    "content",
    "entry",
    "layout",
    "main",
    "page",
    "post",
    "wrap",
    "wrapper",
}
_PAGE_HEAD_NAMES = set(
    """ad ads advert advertisement banner consent cookie dialog footer header masthead menu modal nav navbar navigation
    popup promo topbar""".split()
)
# A class such as "has-sidebar" or "tag-ads" describes the layout or the topic, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"(?:^|[-_])(?:has|with|without|no|category|tag)[-_]")
# Comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENTS_HEADING = re.compile(
    r"""(?:(?:\d+\ |readers?'?\ |leave\ a\ )(?:comment|reply|replies|kommentar|commentaire|comentario)
    | (?:\d+\ |readers?'?\ )?(?:comments|kommentare|commentaires|comentarios) | replies(?=\ \())(?:\ \(\d+\))?:?""",
    re.IGNORECASE | re.VERBOSE,
)
# Score multiplier for text marked up as an article or main content, applied again for the first dense text after the
# headline. It is large enough to outweigh long comments, but too small to make a teaser win as the article.
_CREDIT = 3


class _Element(NamedTuple):
    """An open element, with its two innermost enclosing containers and its innermost enclosing article."""

    tag: str = ""
    container: tuple = ()
    outer_container: tuple = ()
    article: int | None = None
    in_main: bool = False
    dropped_by: str = ""
    is_link: bool = False
    heading: str = ""
    in_code: bool = False
    position: int = 0
    is_doubtful: bool = False

    @property
    def is_headline(self) -> bool:
        return self.heading == "h1"


class _Line(NamedTuple):
    text: str = ""
    element: _Element = _Element()
    is_linked: bool = False

    @property
    def weight(self) -> int:
        """The line's contribution to text density. A link-heavy line only signals that an article continues."""
        return (
            int(self.element.article is not None) if self.is_linked else len(self.text)
        )


def _extract_attribute_words(attributes: dict[str, str], *keys: str) -> set[str]:
    names = " ".join(attributes.get(key, "") for key in keys).split()
    filtered_names = " ".join(
        name for name in names if not _DESCRIPTIVE_CLASS.search(name)
    )
    return {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", filtered_names)}


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


def _is_boilerplate(
    parent: _Element, tag: str, attributes: dict[str, str], is_wrapper: bool
) -> bool:
    if tag in ("html", "body"):
        return False
    if _is_hidden(attributes):
        return True
    # In syntax-highlighted code, classes name token types. The id of a heading or an article section is an anchor
    # that just repeats its topic.
    words = _extract_attribute_words(attributes, "class", "role")
    id_words = _extract_attribute_words(attributes, "id")
    if parent.in_code:
        words = set()
    elif parent.in_main and (tag == "section" or "section" in words):
        words |= id_words - _TOPIC_NAMES
    elif tag not in _HEADING_TAGS:
        words |= id_words
    if words & _BOILERPLATE_NAMES and not (
        is_wrapper and words & _WRAPPER_NAMES and not words & _PAGE_HEAD_NAMES
    ):
        return True
    if tag == "header" or "header" in words:
        # Keep the article's own header, since it contains the headline.
        return not (parent.in_main or words & {"article", "entry", "post", "story"})
    return tag in _BOILERPLATE_TAGS or tag in _WIDGET_TAGS


def _open_element(
    parent: _Element, tag: str, raw_attributes: str, position: int, is_wrapper: bool
) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    is_main = tag == "main" or attributes.get("role") == "main"
    # Some sites wrap the whole page in a form, or in an element named after the adjacent sidebar.
    dropped_by = (
        ""
        if is_main or (tag, parent.dropped_by) == ("article", "form")
        else parent.dropped_by
    )
    if (
        not dropped_by
        and (attributes or tag in _BOILERPLATE_TAGS or tag in _WIDGET_TAGS)
        and not is_main
    ):
        is_page_form = is_wrapper and tag == "form"
        dropped_by = (
            tag
            if not is_page_form and _is_boilerplate(parent, tag, attributes, is_wrapper)
            else ""
        )
    # A top-level article with a boilerplate name stays a candidate, but does not get the main content score boost.
    is_doubtful = (
        dropped_by == tag == "article"
        and parent.article is None
        and not _is_hidden(attributes)
    )
    containers = parent.container, parent.outer_container
    if tag in _CONTAINER_TAGS:
        # Containers with the same class are treated as one, such as the wrappers of an article's paragraphs.
        containers = (tag, attributes.get("class") or position), parent.container
    return _Element(
        tag,
        *containers,
        position if tag == "article" else parent.article,
        parent.in_main or is_main or tag == "article",
        "" if is_doubtful else dropped_by,
        parent.is_link or tag == "a" and "href" in attributes,
        tag if tag in _HEADING_TAGS else parent.heading,
        parent.in_code or tag in ("pre", "code"),
        position,
        parent.is_doubtful or is_doubtful,
    )


class _PageLines:
    """Parser that strips a page's markup and produces one line per block.

    Boilerplate becomes blank lines, as do link-heavy blocks other than paragraphs and headings. Container boundaries
    also emit blank lines: two on close and one on open, so adjacent containers are separated by three.

    Elements are identified by their offset in the HTML. ``around_headlines`` collects the ancestors of dropped
    headlines. When passed back as ``wrappers``, these are not treated as boilerplate if they are forms or also have
    a wrapper name.
    """

    def __init__(self, html: str, wrappers: Collection[int] = ()):
        self.lines: list[_Line] = []
        self.around_headlines: set[int] = set()
        self._wrappers = wrappers
        self._open, self._n_open = [_Element()], Counter()
        self._pieces, self._link_chars = [], 0
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["closes"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._begin(markup["tag"].lower(), markup["attributes"], position)
        self._add_text(html[position:])
        self._end_line()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].dropped_by:
            # Python rejects integers with thousands of digits. Truncated to eight, they are still out of Unicode range.
            text = (
                unescape(_LONG_NUMERIC_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            if self._open[-1].is_link:
                self._link_chars += sum(map(str.isalnum, text))

    def _end_line(self) -> None:
        if self._pieces:
            element = self._open[-1]
            text = " ".join("".join(self._pieces).split())
            is_link_heavy = self._link_chars > 0 and self._link_chars > 0.8 * sum(
                map(str.isalnum, text)
            )
            if is_link_heavy and not (element.heading or self._n_open["p"]):
                self.lines.append(_Line())
            elif text:
                self.lines.append(
                    _Line(text, element, is_link_heavy and not element.is_headline)
                )
            self._pieces, self._link_chars = [], 0

    def _begin(self, tag: str, attributes: str, position: int) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag in _TAGS_CLOSED_BY_SIBLING and self._open[-1].tag == tag:
            self._close(tag)
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_line()
        if (
            tag in _VOID_TAGS
            or tag != "a"
            and attributes.endswith("/")
            and _SELF_CLOSING.fullmatch(attributes)
        ):
            return
        parent = self._open[-1]
        element = _open_element(
            parent, tag, attributes, position, position in self._wrappers
        )
        if tag == "h1" and parent.dropped_by:
            ancestor_positions = (
                ancestor.position for ancestor in reversed(self._open)
            )
            self.around_headlines |= set(
                takewhile(
                    lambda pos: pos not in self.around_headlines, ancestor_positions
                )
            )
        if not parent.dropped_by and (
            tag in _CONTAINER_TAGS or element.dropped_by and tag in _BLOCK_TAGS
        ):
            self.lines.append(_Line())
        self._open.append(element)
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        remaining = self._n_open[tag] - 1
        while self._n_open[tag] > remaining >= 0:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS:
                self._end_line()
            if element.tag in _CONTAINER_TAGS and not element.dropped_by:
                self.lines += [_Line(), _Line()]
            self._n_open[self._open.pop().tag] -= 1


def find_dense_regions(lengths: list[int], window: int, threshold: int) -> list[range]:
    """Return the ranges of lines with high text density, given the length of each line.

    A region is dense if some ``window`` consecutive lines contain at least ``threshold`` characters, or the page's
    maximum if that is lower. It extends from the first non-empty window to the next empty one.
    """
    window_sums = [sum(lengths[i : i + window]) for i in range(len(lengths) + 1)]
    effective_threshold = max(1, min(threshold, max(window_sums)))
    regions, start, is_dense = [], 0, False
    for i, window_sum in enumerate(window_sums):
        is_dense |= window_sum >= effective_threshold
        if window_sum == 0:
            if is_dense:
                regions.append(range(start, i))
            start, is_dense = i + 1, False
    return regions


def _holders(lines: list[_Line]) -> list[int | tuple | None]:
    """Return the owner that each line is scored under: its article, otherwise its container, or None if blank.

    A container with a single line is treated as a wrapper, and the line is assigned to the enclosing container.
    """
    n_lines = Counter(element.container for text, element, _ in lines if text)

    def get_owner(element: _Element) -> int | tuple:
        is_wrapper = n_lines[element.container] == 1 and element.outer_container
        return element.article or (
            element.outer_container if is_wrapper else element.container
        )

    return [get_owner(element) if text else None for text, element, _ in lines]


def _strip_comments_section(lines: list[_Line]) -> list[_Line]:
    """Remove a trailing comments section. Keep it as article text if a section of the same or higher level follows."""
    stop, highest_later_heading = len(lines), "h7"
    for i in range(len(lines) - 1, 0, -1):
        text, element, _ = lines[i]
        if element.heading and not _COMMENTS_HEADING.fullmatch(text):
            highest_later_heading = min(highest_later_heading, element.heading)
        elif "h1" < element.heading < highest_later_heading:
            stop = i
    return lines[:stop]


def _extract_article(lines: list[_Line], window: int, threshold: int) -> str:
    lengths = [line.weight for line in lines]
    owners = _holders(lines)
    scores = Counter()
    dense_indices = [
        i
        for i in chain.from_iterable(find_dense_regions(lengths, window, threshold))
        if lengths[i]
    ]
    if not dense_indices:
        return ""
    for i in dense_indices:
        element = lines[i].element
        scores[owners[i]] += lengths[i] * (
            _CREDIT if element.in_main and not element.is_doubtful else 1
        )
    headlines = [i for i, line in enumerate(lines) if line.element.is_headline]
    lead_candidates = (
        i
        for i in dense_indices
        if headlines and i > headlines[0] and lengths[i] >= threshold
    )
    if (lead_index := next(lead_candidates, None)) is not None:
        scores[owners[lead_index]] *= _CREDIT

    best_owner = max(scores, key=scores.get)
    regions = [
        region
        for region in find_dense_regions(lengths, window, 1)
        if best_owner in owners[region.start : region.stop]
    ]
    selected = [i for i in range(regions[0].start, regions[-1].stop) if lengths[i]]
    # For an article, keep only its own lines. For any other owner, also keep the plain text between its lines.
    is_article = isinstance(best_owner, int)
    selected = [
        i
        for i in range(selected[0], selected[-1] + 1)
        if owners[i] == best_owner or lengths[i] and not is_article
    ]
    if (
        lead_index is not None
        and owners[lead_index] == best_owner
        and headlines[-1] < selected[0]
    ):
        selected = [headlines[-1], *selected]
    return " ".join(
        line.text for line in _strip_comments_section([lines[i] for i in selected])
    )


def html_to_main_text(html: str, window: int = 3, threshold: int = 86) -> str:
    """Extract the text of the article or container whose dense regions score highest, from its first region to its last.

    A wrapper with a name such as "content-sidebar-wrap" is initially classified as boilerplate. If that leaves neither
    a headline nor a marked-up article, the page is parsed again with the headlines' ancestors as possible wrappers.
    """
    page = _PageLines(html)
    if page.around_headlines and not any(
        line.element.is_headline or line.element.in_main for line in page.lines
    ):
        page = _PageLines(html, page.around_headlines)
    return _extract_article(page.lines, window, threshold)


def extract_main_text(
    pages: DataFrame, window: int = 3, threshold: int = 86
) -> DataFrame:
    """Add a ``text`` column with the article extracted from each page's ``html``, replacing any existing one.

    ``window`` is the number of lines in a block, and ``threshold`` is the number of characters that makes a block
    dense. Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.

    Each row is processed independently and in full, so duplicates are preserved and there is no shuffle. HTML that is
    null, empty or has no article yields an empty string. Malformed or truncated markup is parsed on a best-effort
    basis. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a block has at least one line")

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(batches):
            yield pa.array(
                [
                    html_to_main_text(html, window, threshold)
                    for html in chunk.to_pylist()
                ],
                pa.string(),
            )

    return pages.withColumn("text", extract(make_valid_utf8("html")))
