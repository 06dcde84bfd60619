"""Text cleaning and tokenizing as ``Column -> Column`` functions.

All of them run on the JVM with Spark's regular expressions (Java syntax), except the decoding of rare
HTML references (see ``entities``). Null passes through every cleaner.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.entities import decode_entities

# Whitespace as Python's str.isspace() sees it over the Basic Multilingual Plane.
WS = r"\t-\r\x1c-\x1f\x85\p{Z}"
# Anything that is not a Unicode letter, digit, "_" or whitespace.
PUNCT = rf"[^\p{{L}}\p{{N}}_{WS}]"
# Whitespace runs at the start and at the end of a text.
EDGES = rf"\A[{WS}]+|[{WS}]+\z"
# An elision (qu, c, d, j, l, m, n, s, t then an apostrophe), a word, or one other visible character.
TOKEN = rf"(?i)(?:qu|[cdjlmnst])['’]|[\p{{L}}\p{{N}}_]+|[^\p{{L}}\p{{N}}_{WS}]"
# Comments, script and style elements with their content, and tags ("<", optional "/", "!" or "?",
# a letter, up to the next ">").
MARKUP = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[/!?]?[a-z][^>]*>"


def to_lower(col: Column) -> Column:
    """Lowercase Unicode text."""
    return F.lower(col)


def remove_punctuation(col: Column) -> Column:
    """Delete every character that is not a letter, digit, ``_`` or whitespace; accents stay."""
    return F.regexp_replace(col, PUNCT, "")


def strip_markup(col: Column) -> Column:
    """Drop comments, scripts, styles and tags, joining the remaining text with no separator."""
    return F.regexp_replace(col, MARKUP, "")


def remove_html(col: Column) -> Column:
    """Extract the plain text of markup: drop tags, then decode character references."""
    return decode_entities(strip_markup(col))


def remove_white_space(col: Column) -> Column:
    """Strip whitespace (tabs, newlines and no-break spaces too) at both ends; inner runs stay."""
    return F.regexp_replace(col, EDGES, "")


def letters_only(col: Column) -> Column:
    """Replace every character that is not an ASCII letter with a space."""
    return F.regexp_replace(col, "[^A-Za-z]", " ")


def word_tokens(col: Column) -> Column:
    """Split text into elisions, words and single punctuation characters; whitespace is no token."""
    return F.regexp_extract_all(col, F.lit(TOKEN), 0)


def ascii_words(col: Column) -> Column:
    """Maximal runs of ASCII letters, in order."""
    return F.regexp_extract_all(col, F.lit("[A-Za-z]+"), 0)


TextStep = Callable[[Column], Column]

# The cleaning steps a pipeline may name, by the names used in stored settings and cache keys.
STEPS: dict[str, TextStep] = {
    "to_lower": to_lower,
    "remove_html": remove_html,
    "remove_punctuation": remove_punctuation,
    "remove_white_space": remove_white_space,
}


def resolve_steps(steps: Sequence[str | TextStep]) -> list[TextStep]:
    return [STEPS[s] if isinstance(s, str) else s for s in steps]


def step_name(step: str | TextStep) -> str:
    return step if isinstance(step, str) else step.__name__


def clean_pipeline(col: Column, steps: Sequence[str | TextStep]) -> Column:
    """Apply the cleaning steps in order; an empty list changes nothing."""
    out = col
    for step in resolve_steps(steps):
        out = step(out)
    return out


# Cleaning used for the vocabulary and for tokenizing catalog text.
VOCAB_STEPS = ("remove_html", "remove_white_space", "to_lower")
# Cleaning used when catalog text is encoded into vocabulary ids.
ENCODE_STEPS = ("to_lower", "remove_html", "remove_punctuation", "remove_white_space")
