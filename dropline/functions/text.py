"""Column expressions for flat-file text: byte order marks, line breaks, widths, headers.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation on the executors; nothing is evaluated row by row in Python.

Line rules used throughout the package:

* one leading UTF-8 byte order mark (EF BB BF) is dropped;
* CRLF, LF and a lone CR each end a line and are removed;
* a terminator at the very end adds no empty line, so ``a\\nb`` and ``a\\nb\\n`` both hold
  two lines, a lone line break holds one empty line, and empty content holds none;
* invalid UTF-8 bytes are never line breaks (CR and LF cannot occur inside a multi-byte
  UTF-8 sequence), so counting works on any bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The UTF-8 encoding of U+FEFF, the byte order mark.
UTF8_BOM = bytes([0xEF, 0xBB, 0xBF])
# A line ends at CRLF, LF or a lone CR; CRLF is tried first so it counts once.
LINE_BREAK = "\r\n|\r|\n"
# Width the request header pads file names to, in UTF-16 code units.
HEADER_NAME_WIDTH = 32


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_bom(content) -> Column:
    """True when the bytes start with the UTF-8 byte order mark."""
    c = _col(content)
    return F.coalesce(F.substring(c, 1, 3) == F.lit(UTF8_BOM), F.lit(False))


def without_bom(content) -> Column:
    """The bytes with one leading UTF-8 byte order mark removed."""
    c = _col(content)
    return F.when(has_bom(c), c.substr(F.lit(4), F.octet_length(c))).otherwise(c)


def body_text(content) -> Column:
    """Content without its byte order mark, as a string (bytes kept as they are)."""
    return without_bom(content).cast("string")


def ends_with_break(text) -> Column:
    """True when the last byte is CR or LF (checked on bytes, so invalid UTF-8 is safe)."""
    last = F.substring(_col(text).cast("binary"), -1, 1)
    return (last == F.lit(b"\r")) | (last == F.lit(b"\n"))


def without_final_break(text) -> Column:
    """The text without one trailing CRLF, CR or LF (cut on bytes)."""
    b = _col(text).cast("binary")
    cut = (F.when(F.substring(b, -2, 2) == F.lit(b"\r\n"), F.lit(2))
           .when(ends_with_break(b), F.lit(1))
           .otherwise(F.lit(0)))
    return F.substring(b, 1, F.octet_length(b) - cut).cast("string")


def split_lines(text) -> Column:
    """array<string> of the lines of a BOM-free text, terminators removed.

    A final terminator adds no empty element and empty text gives an empty array.
    Null text gives null.  The text is split once, after its final terminator is cut.
    """
    t = _col(text)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.split(without_final_break(t), LINE_BREAK, -1))


def explode_lines(df, keep, lines: Column, pos: str = "_pos", value: str = "value"):
    """One row per element of ``lines``: ``keep`` columns, ``pos`` (from 0) and ``value``.

    ``posexplode_outer`` plus a null filter is used instead of ``posexplode``: for the
    latter the optimizer infers a ``size(lines) > 0`` filter and pushes it below earlier
    exchanges, which would split every file twice.
    """
    exploded = df.select(*keep, lines.alias("_lines")).select(
        *keep, F.posexplode_outer("_lines").alias(pos, value))
    return exploded.where(F.col(pos).isNotNull())


def _occurrences(text: Column, token: str) -> Column:
    """Number of non-overlapping occurrences of an ASCII token, counted on bytes."""
    return ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(token), F.lit("")))) /
            F.lit(len(token))).cast("long")


def break_counts(text) -> tuple[Column, Column, Column]:
    """(crlf, lf, cr): CR+LF pairs, LF not after CR, CR not before LF."""
    t = _col(text)
    crlf = _occurrences(t, "\r\n")
    lf = _occurrences(t, "\n") - crlf
    cr = _occurrences(t, "\r") - crlf
    return crlf, lf, cr


def line_count(content) -> Column:
    """Number of lines in the bytes (BOM dropped), valid UTF-8 or not; 0 for empty or null."""
    t = body_text(content)
    crlf, lf, cr = break_counts(t)
    tail = F.when((F.octet_length(t) > 0) & ~ends_with_break(t), F.lit(1)).otherwise(F.lit(0))
    return F.coalesce(crlf + lf + cr + tail, F.lit(0)).cast("long")


def content_or_empty(content) -> Column:
    """File bytes, with a missing (null) content read as zero bytes."""
    return F.coalesce(_col(content), F.lit(b""))


def is_valid_utf8(content) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlong forms, surrogates or stray bytes)."""
    return F.is_valid_utf8(_col(content).cast("string"))


def utf16_width(text) -> Column:
    """Length in UTF-16 code units: characters outside the BMP (emoji) count 2."""
    t = _col(text)
    return (F.octet_length(F.encode(t, "UTF-16BE")) / 2).cast("int")


def pad_to_width(text, width, size) -> Column:
    """Right-pad with spaces to ``size`` UTF-16 units; null when ``width`` exceeds ``size``.

    ``rpad`` is not used because it silently truncates and counts code points.
    """
    t = _col(text)
    w = _col(width)
    s = size if isinstance(size, Column) else F.lit(size)
    return F.when(w <= s, F.concat(t, F.repeat(F.lit(" "), s - w)))


def header_prefix(line_count_col, padded_name) -> Column:
    """'H' + line count + '|' + padded name + '##' (the request header)."""
    return F.concat(F.lit("H"), _col(line_count_col).cast("string"), F.lit("|"), _col(padded_name),
                    F.lit("##"))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def hidden_or_temporary(name) -> Column:
    """Names the ingest never reads: leading '_' or '.', or a '._COPYING_' suffix."""
    n = _col(name)
    return n.startswith("_") | n.startswith(".") | n.endswith("._COPYING_")
