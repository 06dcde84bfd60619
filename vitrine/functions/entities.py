"""Decoding HTML character references (``&amp;``, ``&eacute;``, ``&#233;`` ...) on the JVM.

Decoding is one left-to-right pass, so ``&amp;lt;`` gives ``&lt;`` and never ``<``. The result is the
same as Python's ``html.unescape``:

A text holding an ``&`` is cut into pieces (references and runs of plain text) by one regular
expression; each reference is decoded on its own (numeric ones from their code point; named ones from
a small table of the common names first, then the full HTML5 table, with the standard's
longest-prefix rule for names without ``;``) and the pieces are joined again. Text without ``&`` is
returned as it is.

The tables come from Python's standard ``html.entities.html5``; the handful of code points that the
standard decodes specially (NUL, C1 controls, non-characters) are derived from ``html.unescape``.
"""

from __future__ import annotations

import html
import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named references looked up first (a small table): the markup basics, then the Latin-1 letters and
# signs of French listings.
COMMON_ENTITIES = [
    "lt", "gt", "quot", "apos", "nbsp",
    "agrave", "aacute", "acirc", "atilde", "auml", "aring", "aelig", "ccedil",
    "egrave", "eacute", "ecirc", "euml", "igrave", "iacute", "icirc", "iuml",
    "ntilde", "ograve", "oacute", "ocirc", "otilde", "ouml", "oslash",
    "ugrave", "uacute", "ucirc", "uuml", "yacute", "yuml", "oelig", "szlig",
    "Agrave", "Aacute", "Acirc", "Atilde", "Auml", "Aring", "AElig", "Ccedil",
    "Egrave", "Eacute", "Ecirc", "Euml", "Igrave", "Iacute", "Icirc", "Iuml",
    "Ntilde", "Ograve", "Oacute", "Ocirc", "Otilde", "Ouml", "Oslash",
    "Ugrave", "Uacute", "Ucirc", "Uuml", "Yacute", "OElig",
    "laquo", "raquo", "lsquo", "rsquo", "ldquo", "rdquo", "ndash", "mdash", "hellip",
    "euro", "pound", "cent", "yen", "deg", "copy", "reg", "trade", "middot", "times", "divide",
    "sup1", "sup2", "sup3", "frac12", "frac14", "frac34", "plusmn", "micro", "para", "sect", "bull",
]

_COMMON = {name: html.entities.html5[name + ";"] for name in COMMON_ENTITIES}

# One piece of a text: a numeric reference, a named reference (up to 32 name characters), a run of
# plain text, or a lone "&".
_PIECE = r"&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[^\t\n\f <&#;]{1,32};?|[^&]+|&"

# Code points the standard decodes to something other than themselves (up to U+00FF and the
# non-characters), derived from html.unescape.
_SPECIAL_CODEPOINTS = {
    n: html.unescape(f"&#{n};")
    for n in [*range(0, 0x100), *range(0xFDD0, 0xFDF0), *[p * 0x10000 + k for p in range(17) for k in (0xFFFE, 0xFFFF)]]
    if html.unescape(f"&#{n};") != chr(n)
}


def literal_map(d: dict) -> Column:
    """A constant string map, written as one JSON literal that the optimizer folds once."""
    return F.from_json(F.lit(json.dumps(d, sort_keys=True)), "map<string,string>")


_NAMES = None
_SPECIALS = None
_COMMON_MAP = None


def _tables() -> tuple[Column, Column]:
    global _NAMES, _SPECIALS, _COMMON_MAP
    if _NAMES is None:
        _NAMES = literal_map(dict(html.entities.html5))
        _SPECIALS = literal_map({str(k): v for k, v in _SPECIAL_CODEPOINTS.items()})
        _COMMON_MAP = literal_map({f"{k};": v for k, v in {**_COMMON, "amp": "&"}.items()})
    return _NAMES, _SPECIALS


def _from_codepoint(num: Column) -> Column:
    """The text of a numeric reference's code point (``num`` a non-negative long, null if too big)."""
    _, specials = _tables()
    plain = F.decode(F.unhex(F.lpad(F.conv(num.cast("string"), 10, 16), 8, "0")), "UTF-32")
    invalid = num.isNull() | (num > F.lit(0x10FFFF)) | num.between(0xD800, 0xDFFF)
    return F.coalesce(
        F.element_at(specials, num.cast("string")),
        F.when(invalid, F.lit("�")).otherwise(plain),
    )


def _decode_piece(p: Column) -> Column:
    names, _ = _tables()
    body = F.regexp_replace(p, ";$", "")
    digits = F.when(body.rlike("^&#[0-9]+$"), F.regexp_replace(F.substring(body, 3, 1 << 20), "^0+(?=.)", ""))
    hexd = F.when(body.rlike("^&#[xX][0-9a-fA-F]+$"), F.regexp_replace(F.substring(body, 4, 1 << 20), "^0+(?=.)", ""))
    code = F.coalesce(
        F.when(F.length(digits) <= 9, digits.cast("long")),
        F.when(F.length(hexd) <= 8, F.conv(hexd, 16, 10).cast("long")),
    )
    numeric = F.when(digits.isNotNull() | hexd.isNotNull(), _from_codepoint(code))

    s = F.substring(p, 2, 40)
    n = F.length(s)
    cands = F.filter(
        F.transform(
            F.sequence(n - 1, F.lit(2), F.lit(-1)),
            lambda x: F.struct(x.alias("x"), F.element_at(names, F.substring(s, 1, x)).alias("v")),
        ),
        lambda c: c["v"].isNotNull(),
    )
    # the longest known prefix of the name (at least two characters), then the rest as text
    first = F.when(n > 2, F.get(cands, 0))
    prefix = F.when(first.isNotNull(), F.concat(first["v"], F.substring(s, first["x"] + 1, 1000)))
    named = F.when(p.startswith("&") & (n > 0), F.coalesce(F.element_at(_COMMON_MAP, s), F.element_at(names, s), prefix))
    return F.coalesce(numeric, named, p)


def _piecewise(col: Column) -> Column:
    pieces = F.regexp_extract_all(col, F.lit(_PIECE), 0)
    return F.array_join(F.transform(pieces, _decode_piece), "")


def decode_entities(col: Column) -> Column:
    """Decode every HTML character reference in ``col`` (null stays null)."""
    return F.when(~col.contains("&"), col).otherwise(_piecewise(col))
