"""JSON parsed and written again with every number as it was delivered.

Parsers that turn numbers into numbers lose trailing zeros, exponents and digits beyond their
precision. Here a number stays the text it was.
"""

from __future__ import annotations

import json
import re
from typing import Any

_encoded = json.JSONEncoder(ensure_ascii=False).encode
_UNPAIRED = re.compile("[\ud800-\udfff]")


def _storable(text: str) -> str:
    """Text with unpaired surrogates, which JSON allows and UTF-8 can't hold, as the escapes they were."""
    return _UNPAIRED.sub(lambda c: f"\\u{ord(c[0]):04x}", text) if not text.isascii() else text


def _quoted(value: Any) -> str:
    return _storable(_encoded(value))


class NumberText(str):
    """A number as delivered."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_parse = json.JSONDecoder(parse_int=NumberText, parse_float=NumberText, parse_constant=_no_constant).decode


def parsed(text: str | None) -> tuple[bool, Any]:
    """Whether the text is JSON, and its value. Of a repeated field name the last one counts."""
    try:
        return (text is not None), (None if text is None else _parse(text))
    except (ValueError, RecursionError):
        return False, None


def written(value: Any, sort: bool = False) -> str:
    """A parsed value as compact JSON, with the keys of objects as delivered or sorted."""
    if isinstance(value, NumberText):
        return str(value)
    if isinstance(value, dict):
        fields = sorted(value.items()) if sort else value.items()
        return "{" + ",".join(f"{_quoted(k)}:{written(v, sort)}" for k, v in fields) + "}"
    if isinstance(value, list):
        return "[" + ",".join(written(v, sort) for v in value) + "]"
    return _quoted(value)


def field_text(value: Any) -> str | None:
    """A field's value as text: strings as themselves, other values as JSON, null as None."""
    if value is None:
        return None
    if isinstance(value, str) and not isinstance(value, NumberText):
        return _storable(value)
    return written(value)
