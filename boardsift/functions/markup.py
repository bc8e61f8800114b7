"""Extract raw strings from HTML. All logic that interprets them is implemented as Spark expressions.

Parsing is lenient. Tag names are case-insensitive and void tags are self-closing. An end tag closes
all elements up to the nearest matching open tag, or is ignored if there is none. Any other element
stays open until the end of the page. Element text excludes comments, scripts and styles.
"""

import re
import sys
from collections import Counter
from collections.abc import Sequence
from functools import cached_property
from html import unescape
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from boardsift.functions.batches import in_slices

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML void elements, plus <script> and <style>. Each is parsed as a single token.
_LEAF_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr script style".split()
)

# Every alternative can match up to the end of input, so truncated markup never causes backtracking.
_MARKUP_RE = re.compile(
    r"""(<(?:
        / [^>]*+ >?                                                                 # end tag
      | [sS] (?i: cript(?=[\s/>]) .*? (?:</script(?=[\s/>])[^>]*+>?|\Z)
                | tyle(?=[\s/>]) .*? (?:</style(?=[\s/>])[^>]*+>?|\Z) )
      | [a-zA-Z] [^>=]*+ (?: > | (?: =\s*+ (?:"[^"]*+"?|'[^']*+'?|[^\s>]*+) [^>=]*+ )*+ >? )
      | !-- .*? (?:-->|\Z)                                                          # comment
      | [!?] [^>]*+ >?                                                              # declaration
    ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_NAME_RE = re.compile(r"<(/?[a-zA-Z][^\s/>]*)", re.ASCII)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?|>.+""",
    re.ASCII | re.DOTALL,
)


class Selector(NamedTuple):
    """Matches elements by CSS class and, optionally, tag name.

    Multiple classes must equal the element's full class list, in order. A single class can match
    any of the element's classes.
    """

    classes: str
    tag: str | None = None

    def widened(self) -> "Selector":
        """Return a copy of this selector that keeps only its first class."""
        return Selector(self.classes.split()[0], self.tag)


def _decode_entities(text: str) -> str:
    try:
        return unescape(text) if "&" in text else text
    except ValueError:
        # Numeric character references with thousands of digits exceed Python's int conversion limit.
        return unescape(re.sub("&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def _get_attribute(start_tag: str, name: str) -> str | None:
    for attr_name, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE_RE.findall(start_tag)
    ):
        if attr_name.lower() == name:
            return _decode_entities(double_quoted or single_quoted or unquoted)
    return None


def _get_classes(start_tag: str) -> list[str]:
    return (_get_attribute(start_tag, "class") or "").split()


class _Tag:
    """A markup token. End tags have names like "/p"; comments have no name."""

    __slots__ = ("markup", "name", "is_end", "closer", "is_description", "is_criterion")

    def __init__(self, markup: str):
        match = _TAG_NAME_RE.match(markup)
        self.markup = markup
        self.name = match and match[1].lower()
        self.is_end = match and markup[1] == "/"
        needs_end_tag = match and not self.is_end and self.name not in _LEAF_TAGS
        self.closer = f"/{self.name}" if needs_end_tag else None
        self.is_description = self.is_criterion = False

    def fits(self, selector_classes: list[str], tag_name: str | None) -> bool:
        if self.is_end or not self.name or tag_name not in (None, self.name):
            return False
        classes = _get_classes(self.markup)
        return (
            selector_classes == classes
            if len(selector_classes) > 1
            else selector_classes[0] in classes
        )


class TagCache(dict):
    """Cache of parsed tags. Pages from one board repeat the same few tags, so each is parsed only once."""

    def __init__(self, description: Selector, criterion: Selector):
        self._description = description.classes.split(), description.tag
        self._criterion = criterion.classes.split(), criterion.tag

    def __missing__(self, markup: str) -> _Tag:
        tag = self[markup] = _Tag(markup)
        if self._description[0][0] in markup or self._criterion[0][0] in markup:
            tag.is_description = tag.fits(*self._description)
            tag.is_criterion = tag.fits(*self._criterion)
        return tag


class Page:
    """A tokenized HTML page, with one extraction method per part.

    Elements are identified by the index of their start tag. `_texts[i]` is the text preceding `_tags[i]`.
    """

    def __init__(self, html: str, known: TagCache):
        tokens = _MARKUP_RE.split(html + " ")
        if tokens[-1]:
            tokens[-1] = tokens[-1][:-1]
        else:
            # Truncated markup at the end of the page consumed the sentinel space, so drop that token.
            del tokens[-2:]
        self._texts = tokens[0::2]
        self._tags = list(map(known.__getitem__, tokens[1::2]))
        self._names = list(map(attrgetter("name"), self._tags))

    def title(self) -> str | None:
        """Return the text of the first <title>."""
        return (
            self._text(self._names.index("title")) if "title" in self._names else None
        )

    def h1(self) -> str | None:
        """Return the text of the first <h1>."""
        return self._text(self._names.index("h1")) if "h1" in self._names else None

    def hrefs(self) -> list[str]:
        """Return the href of every <a> that has one."""
        hrefs = (
            _get_attribute(tag.markup, "href") for tag in self._tags if tag.name == "a"
        )
        return [href for href in hrefs if href is not None]

    def criteria(self) -> list[str]:
        """Return the text of every criterion."""
        return [
            self._text(index)
            for index, tag in enumerate(self._tags)
            if tag.is_criterion
        ]

    def labels(self) -> list[str | None]:
        """Return the text of the last <h3> that starts before each criterion."""
        labels, heading_index = [], None
        for index, tag in enumerate(self._tags):
            if tag.is_criterion:
                labels.append(
                    None if heading_index is None else self._text(heading_index)
                )
            if tag.name == "h3":
                heading_index = index
        return labels

    def blocks(self) -> list[tuple[str | None, str]] | None:
        """Return (tag name, text) for each direct child of the description, or None if it is missing."""
        parent = next(
            (index for index, tag in enumerate(self._tags) if tag.is_description), None
        )
        if parent is None:
            return None
        blocks, index, end = [], parent + 1, self._end(parent)
        while index <= end:
            if self._texts[index]:
                blocks.append((None, _decode_entities(self._texts[index])))
            if index < end and not self._tags[index].is_end:
                child, index = index, self._end(index)
                blocks.append((self._names[child], self._text(child, index)))
            index += 1
        return blocks

    def description_classes(self) -> list[str]:
        """Return the class list of every element matching the description selector."""
        return [
            " ".join(_get_classes(tag.markup))
            for tag in self._tags
            if tag.is_description
        ]

    def criterion_classes(self) -> list[str]:
        """Return the class list of every element matching the criterion selector."""
        return [
            " ".join(_get_classes(tag.markup)) for tag in self._tags if tag.is_criterion
        ]

    def body(self) -> tuple[list[str], str]:
        """Return the distinct tag names and the space-separated distinct words outside any <title>."""
        names, texts, index = set(), [self._texts[0]], 0
        while index < len(self._tags):
            if self._names[index] == "title":
                index = self._end(index)
            else:
                names.add(self._names[index])
            index += 1
            texts += self._texts[index : index + 1]
        words = dict.fromkeys(" ".join(texts).split())
        return sorted(name for name in names if name and name[0] != "/"), " ".join(
            words
        )

    def _text(self, start: int, end: int | None = None) -> str:
        texts = self._texts[start + 1 : (end or self._end(start)) + 1]
        text = "".join(texts)
        return "".join(map(_decode_entities, texts)) if "&" in text else text

    def _end(self, start: int) -> int:
        """Return the index where the element at `start` ends. Only invalid nesting requires a full-page scan."""
        expected_end_tags = []
        for index in range(start, len(self._tags)):
            tag = self._tags[index]
            if tag.closer:
                expected_end_tags.append(tag.closer)
            elif tag.is_end and tag.name != expected_end_tags.pop():
                return self._all_ends.get(start, len(self._tags))
            if not expected_end_tags:
                return index
        return len(self._tags)

    @cached_property
    def _all_ends(self) -> dict[int, int]:
        end_indices = {}
        stack = []
        open_counts = Counter()
        for index, tag in enumerate(self._tags):
            if tag.closer:
                stack.append(index)
                open_counts[tag.closer] += 1
            elif depth := open_counts[tag.name]:
                while open_counts[tag.name] == depth:
                    end_indices[stack[-1]] = index
                    open_counts[self._tags[stack.pop()].closer] -= 1
        return end_indices


def _extract_title(html: str, known: TagCache) -> str | None:
    """Return the same result as `Page.title`, but stop parsing early if the title is plain text."""
    matches = _MARKUP_RE.finditer(html)
    start_match = next(
        (match for match in matches if known[match[1]].name == "title"), None
    )
    end_match = next(matches, None)
    if end_match and end_match[1] == "</title>":
        return _decode_entities(html[start_match.end() : end_match.start()])
    return start_match and Page(html, known).title()


_STRING_LIST_TYPE = pa.list_(pa.string())
PART_TYPES = {
    "title": pa.string(),
    "h1": pa.string(),
    "hrefs": _STRING_LIST_TYPE,
    "criteria": _STRING_LIST_TYPE,
    "labels": _STRING_LIST_TYPE,
    "blocks": pa.list_(pa.struct([("tag", pa.string()), ("text", pa.string())])),
    "description_classes": _STRING_LIST_TYPE,
    "criterion_classes": _STRING_LIST_TYPE,
    "body": pa.struct([("names", _STRING_LIST_TYPE), ("text", pa.string())]),
}


def extract_page_parts(html: str, parts: Sequence[str], known: TagCache) -> tuple:
    """Extract the requested parts from a single page."""
    if len(parts) == 1 and parts[0] == "title":
        return (_extract_title(html, known),)
    page = Page(html, known)
    return tuple([getattr(page, part)() for part in parts])


def parse_page(
    html: Column, parts: Sequence[str], description: Selector, criterion: Selector
) -> Column:
    """Parse each page into a struct of the requested parts (see `Page`). Null HTML yields null fields."""
    struct_type = pa.struct([(part, PART_TYPES[part]) for part in parts])
    null_row = (None,) * len(parts)

    @arrow_udf(from_arrow_type(struct_type))
    @in_slices
    def read_pages(batch: pa.Array) -> pa.Array:
        tag_cache = TagCache(description, criterion)
        pages = [
            (
                null_row
                if raw_html is None
                else extract_page_parts(
                    raw_html.decode(errors="replace"), parts, tag_cache
                )
            )
            for raw_html in batch.to_numpy(zero_copy_only=False)
        ]
        return pa.array(pages, struct_type)

    return read_pages(html.cast("binary"))
