"""Fallback parser for the rare JSON that Spark rejects or alters. Imposes no limits and preserves number literals."""

import json
import re
from typing import Any, NamedTuple

_STRING = r'"(?:[^"\\]++|\\.)*+"?'
_STRING_OR_BRACKET = re.compile(rf"{_STRING}|([\[{{])|([\]}}])", re.DOTALL)
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


class JsonNumber(str):
    """A JSON number stored as its original literal."""


class JsonContainer(NamedTuple):
    """A JSON array or object. In ``members``, a nested container is represented by a one-element list of its index."""

    members: list | dict


class JsonDocument:
    """A single parsed RFC 8259 JSON value. Invalid input raises ``ValueError``.

    Containers are parsed iteratively, so nesting depth is unlimited.
    """

    def __init__(self, text: str):
        self._containers, stack, offset = [], [[]], 0
        for token in _STRING_OR_BRACKET.finditer(text):
            if token[1]:
                stack[-1].append(text[offset : token.start()])
                stack.append([])
                offset = token.start()
            elif token[2] and len(stack) > 1:
                fragments = stack.pop()
                stack[-1].append(f"[{len(self._containers)}]")
                self._containers.append(
                    JsonContainer(_parse_flat(*fragments, text[offset : token.end()]))
                )
                offset = token.end()
        if len(stack) > 1:
            raise ValueError("The text ends inside an array or object.")
        self.root = self._resolve(_parse_flat(*stack[0], text[offset:]))

    def fields(self, value: Any) -> dict[str, Any] | None:
        """Return an object's members, keeping the last value for duplicate keys, or None for a non-object."""
        if not (isinstance(value, JsonContainer) and isinstance(value.members, dict)):
            return None
        return {
            _replace_lone_surrogates(key): self._resolve(member)
            for key, member in value.members.items()
        }

    def elements(self, value: Any) -> list | None:
        """Return an array's elements, or None for a non-array."""
        is_array = isinstance(value, JsonContainer) and isinstance(value.members, list)
        return list(map(self._resolve, value.members)) if is_array else None

    def source(self, container: JsonContainer) -> str:
        """Serialize a container to single-line JSON with unique keys, original number literals and minimal escaping."""
        fragments, stack = [], [container]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                fragments.append(node)
                continue
            is_array = isinstance(node.members, list)
            parts = []
            for key, member in (
                enumerate(node.members) if is_array else node.members.items()
            ):
                parts += (
                    ",",
                    "" if is_array else f"{_serialize_scalar(key)}:",
                    _serialize_scalar(self._resolve(member)),
                )
            opening, closing = "[]" if is_array else "{}"
            stack += reversed([opening, *parts[1:], closing])
        return "".join(fragments)

    def describe(self, value: Any) -> tuple[str, str | None, int | None]:
        """Return a value's JSON type, text and member count (None for scalars)."""
        if isinstance(value, JsonContainer):
            return (
                "array" if isinstance(value.members, list) else "object",
                self.source(value),
                len(value.members),
            )
        if isinstance(value, str):
            return (
                "number" if isinstance(value, JsonNumber) else "string",
                _replace_lone_surrogates(value),
                None,
            )
        return (
            ("null", None, None)
            if value is None
            else ("boolean", json.dumps(value), None)
        )

    def _resolve(self, member: Any) -> Any:
        return self._containers[int(member[0])] if isinstance(member, list) else member


def _parse_flat(*fragments: str) -> Any:
    # ``int`` rejects NaN and Infinity, which Python would otherwise accept.
    return json.loads(
        "".join(fragments),
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=int,
    )


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which UTF-8 can't encode, with U+FFFD."""
    return _LONE_SURROGATE.sub("\ufffd", text)


def _serialize_scalar(value: Any) -> str | JsonContainer:
    """Serialize a scalar to JSON. Containers are returned unchanged."""
    if isinstance(value, JsonNumber | JsonContainer):
        return value
    return (
        json.dumps(value, ensure_ascii=False).encode(errors="backslashreplace").decode()
    )
