"""Plain-Python statements of the line and version rules, used as brute-force references."""

from __future__ import annotations

import re

BOM = b"\xef\xbb\xbf"


def py_lines(content: bytes | None) -> list[str] | None:
    """Lines of valid UTF-8 bytes; None when the bytes are not UTF-8."""
    b = content or b""
    if b.startswith(BOM):
        b = b[3:]
    try:
        s = b.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if s == "":
        return []
    parts = re.split(r"\r\n|\r|\n", s)
    if s.endswith(("\r", "\n")):
        parts = parts[:-1]
    return parts


def py_line_count(content: bytes | None) -> int:
    b = content or b""
    if b.startswith(BOM):
        b = b[3:]
    s = b.decode("latin-1")
    if s == "":
        return 0
    parts = re.split(r"\r\n|\r|\n", s)
    return len(parts) - (1 if s.endswith(("\r", "\n")) else 0)


def utf16_units(name: str) -> int:
    return len(name.encode("utf-16-be")) // 2


def header(n: int, name: str, width: int = 32) -> str:
    return "H" + str(n) + "|" + name + " " * (width - utf16_units(name)) + "##"
