"""Lenient HTML parsing and element lookup for a single page.

An end tag closes everything up to the nearest open element with the same name and is ignored if there is none. Start
tags never close elements, and any still open are closed at the end of the page. Comments, scripts and styles yield no
elements or text. No DOM tree is built: an element is identified by the index of its start tag, and its descendants are
the elements indexed between its start and end tags.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from html.entities import html5

# HTML void elements, which never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

DOCUMENT_ROOT = -1

_MARKUP_PATTERN = re.compile(
    r"""<(?: [sS](?i:cript(?=[\s/>]) .*? (?:</script(?=[\s/>])[^>]*>?|\Z))
           | [sS](?i:tyle(?=[\s/>]) .*? (?:</style(?=[\s/>])[^>]*>?|\Z))
           | (/?+[a-zA-Z][^\s/>]*+)                                                   # a tag: its name,
             (|[^>=]*+ (?:=\s*+ (?:"[^"]*+"?|'[^']*+'?|[^\s>]*+) [^>=]*+)*+) >        # and its attributes
           | /?[a-zA-Z].*                                                             # a tag that the page ends in
           | !-- .*? (?:-->|\Z)
           | [!?/][^>]*>?                                                             # a doctype or the like
        )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(
    r"&(?:#[0-9]{1,20}|#[xX][0-9a-fA-F]{1,20}|([a-zA-Z0-9]+))[;=]?"
)


@dataclass(frozen=True, eq=False)
class Element:
    """A selector that matches elements with the given ``tag`` and all other specified conditions.

    ``has_class`` matches a single class token and ``classes`` the entire class list in order. ``attribute`` is an
    exact (name, value) pair and ``text`` the exact, unstripped text. ``inside`` matches an ancestor at any depth.
    Tag and attribute names are case-insensitive.
    """

    tag: str
    has_class: str | None = None
    classes: str | None = None
    attribute: tuple[str, str] | None = None
    text: str | None = None
    inside: "Element | None" = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "tag", self.tag.lower())
        if self.attribute:
            object.__setattr__(
                self, "attribute", (self.attribute[0].lower(), self.attribute[1])
            )

    def accepts(self, tag_body: str) -> bool:
        """Check if a start tag satisfies the class and attribute conditions."""
        classes = (_get_attribute(tag_body, "class") or "").split()
        return (
            (self.has_class is None or self.has_class in classes)
            and (self.classes is None or self.classes.split() == classes)
            and (
                self.attribute is None
                or _get_attribute(tag_body, self.attribute[0]) == self.attribute[1]
            )
        )


class Page:
    """An HTML page. Tags are indexed lazily, on the first search that could match."""

    def __init__(self, html: str):
        self._html = html
        self._starts: dict[str, list[int]] | None = None
        self._matches: dict[Element, list[int]] = {}

    def find_all(self, element: Element, scope: int) -> list[int]:
        """Return the distinct matching descendants of the element ``scope``, in document order."""
        matches = self._matches.get(element)
        if matches is None:
            matches = self._matches[element] = self._search(element)
        if element.inside is None or not matches:
            return self._within(matches, scope)
        results, last_end = [], scope
        for ancestor in self.find_all(element.inside, scope):
            if ancestor > last_end:
                results += self._within(matches, ancestor)
                last_end = self._ends[ancestor]
        return results

    def descend(self, path: tuple[Element, ...], scope: int) -> int | None:
        """Follow ``path`` from ``scope``, taking the first match at each step. Return None if a step has no match."""
        for element in path:
            matches = self.find_all(element, scope)
            if not matches:
                return None
            scope = matches[0]
        return scope

    def text(self, idx: int) -> str:
        """Return all text inside an element, concatenated without a separator."""
        return "".join(
            map(_decode_entities, self._texts[idx + 1 : self._ends[idx] + 1])
        )

    def attribute(self, idx: int, name: str) -> str | None:
        """Return an attribute's value: ``''`` if it has no value, the last one if repeated, or None if missing."""
        return _get_attribute(self._bodies[idx], name)

    def _within(self, matches: list[int], scope: int) -> list[int]:
        if scope == DOCUMENT_ROOT:
            return matches
        return matches[
            bisect_right(matches, scope) : bisect_left(matches, self._ends[scope])
        ]

    def _search(self, element: Element) -> list[int]:
        token = element.has_class or (element.classes or "").partition(" ")[0]
        if self._starts is None:
            if token not in self._html and token not in _decode_entities(self._html):
                return []
            self._index()
        matches = self._starts[element.tag]
        if token or element.attribute:
            # Listing pages repeat the same start tag many times, so evaluate each distinct tag body only once.
            unique_bodies = {self._bodies[idx] for idx in matches}
            accepted = {
                body
                for body in unique_bodies
                if (token in body or "&" in body) and element.accepts(body)
            }
            matches = [idx for idx in matches if self._bodies[idx] in accepted]
        if element.text is not None:
            matches = [idx for idx in matches if self.text(idx) == element.text]
        return matches

    def _index(self) -> None:
        parts = _MARKUP_PATTERN.split(self._html)
        self._texts, tags, bodies = parts[0::3], parts[1::3], parts[2::3]
        starts = defaultdict(list)
        ends = [len(tags)] * len(tags)
        open_by_name = defaultdict(list)
        nesting_stack = []
        for idx, tag in enumerate(tags):
            if tag is None:
                continue
            tag = tag.lower()
            if tag[0] == "/":
                tag_stack = open_by_name.get(tag[1:])
                innermost = None
                while tag_stack and innermost is not tag_stack:
                    innermost = nesting_stack.pop()
                    ends[innermost.pop()] = idx
                continue
            starts[tag].append(idx)
            if tag in VOID_TAGS or (
                bodies[idx][-1:] == "/" and not _ends_in_unquoted_value(bodies[idx])
            ):
                ends[idx] = idx
            else:
                tag_stack = open_by_name[tag]
                tag_stack.append(idx)
                nesting_stack.append(tag_stack)
        self._starts, self._ends, self._bodies = starts, ends, bodies


def _get_attribute(tag_body: str, name: str) -> str | None:
    for key, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE_PATTERN.findall(tag_body)
    ):
        if key.lower() == name:
            value = double_quoted or single_quoted or unquoted
            return (
                _ENTITY_PATTERN.sub(_decode_attribute_entity, value)
                if "&" in value
                else value
            )
    return None


def _ends_in_unquoted_value(tag_body: str) -> bool:
    """Distinguish ``<a href=../>``, where the slash is part of the value, from the self-closing ``<i class="x"/>``."""
    attributes = _ATTRIBUTE_PATTERN.findall(tag_body)
    return bool(
        attributes and attributes[-1][3] and tag_body.endswith(attributes[-1][3])
    )


def _decode_entities(text: str) -> str:
    return (
        _ENTITY_PATTERN.sub(lambda entity: unescape(entity[0]), text)
        if "&" in text
        else text
    )


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an attribute entity as browsers do: ``&copy`` in ``?a=1&copy=2`` and ``&reg`` in ``&region`` are kept."""
    is_named = entity[1] is not None
    return html5.get(entity[0][1:], entity[0]) if is_named else unescape(entity[0])
