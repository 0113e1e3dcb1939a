"""Text expressions: accent folding, slugs, place-name canonical forms, URLs.

Spark SQL has no Unicode normalisation function, so accent folding is done
with `translate` over a table generated from the Unicode database by a rule:
every code point whose canonical decomposition (NFD) is one base character
plus combining marks maps to that base character. Combining marks that are
already separate (decomposed input) are removed with a regular expression.
Hangul syllables decompose into two or three letters each, by arithmetic.
Together this equals "NFD, then drop combining marks".
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country words dropped from the end of a place text when grouping variants.
COUNTRY_WORDS = ["br", "ar", "py", "uy"]

# Query parameter that carries the API key, and what replaces its value.
KEY_PARAM = "appid"
KEY_MASK = "***"

_COMBINING_MARKS = r"\p{M}"
# Syllables are numbered by leading consonant, vowel and optional final consonant, in this order.
_SYLLABLES = ("\uac00", "\ud7a3")
_LEADING, _VOWELS, _FINALS = ("".join(map(chr, range(first, first + n))) for first, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))
_WHITESPACE_RUN = r"(?U)\s+"
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@functools.lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """(source, target) strings for `translate`, built from the Unicode database."""
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) in ("Mn", "Mc", "Me", "Cs"):
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def decompose_hangul(c: str | Column) -> Column:
    """Hangul syllables as their letters; texts without any stay as they are."""
    first, last = _SYLLABLES

    def letters(character: Column) -> Column:
        number = F.ascii(character) - ord(first)
        places = ((_LEADING, F.floor(number / 588) + 1), (_VOWELS, F.floor(number % 588 / 28) + 1), (_FINALS, number % 28))
        parts = [F.when(place > 0, F.substring(F.lit(row), place.cast("int"), F.lit(1))).otherwise("") for row, place in places]
        return F.when(character.between(first, last), F.concat(*parts)).otherwise(character)

    text = _col(c)
    characters = F.regexp_extract_all(text, F.lit("(?s)(.)"), F.lit(1))
    return F.when(text.rlike(f"[{first}-{last}]"), F.array_join(F.transform(characters, letters), "")).otherwise(text)


def strip_accents(c: str | Column) -> Column:
    """Drop accents: fold precomposed letters, then remove loose combining marks."""
    src, dst = fold_table()
    return F.regexp_replace(F.translate(decompose_hangul(c), src, dst), _COMBINING_MARKS, "")


def location_slug(location: str | Column) -> Column:
    """Lower-case, comma and space to '_', then accents removed; no trimming."""
    lowered = F.lower(_col(location))
    return strip_accents(F.translate(lowered, ", ", "__"))


def trim_whitespace(c: str | Column) -> Column:
    """Trim any Unicode white space at both ends."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def canonical_place(location: str | Column) -> Column:
    """Canonical form of a hand-typed place text.

    Accents removed, lower case, commas as spaces, white space collapsed and
    trimmed, and trailing country words (possibly repeated) dropped.
    """
    folded = F.lower(strip_accents(_col(location)))
    spaced = F.regexp_replace(F.translate(folded, ",", " "), _WHITESPACE_RUN, " ")
    trimmed = trim_whitespace(spaced)
    countries = "|".join(COUNTRY_WORDS)
    return F.regexp_replace(trimmed, rf"(?: (?:{countries}))+$", "")


def mask_key(url: str | Column) -> Column:
    """The URL with every appid value replaced by '***'; NULL when NULL or empty."""
    u = _col(url)
    masked = F.regexp_replace(u, rf"([?&]{KEY_PARAM}=)[^&#]*", rf"$1{KEY_MASK}")
    return F.when(u.isNull() | (u == ""), F.lit(None).cast("string")).otherwise(masked)


def exposes_key(url: str | Column) -> Column:
    """True when an appid parameter carries a non-empty value other than '***'."""
    mask = KEY_MASK.replace("*", r"\*")
    pattern = rf"[?&]{KEY_PARAM}=(?!{mask}(?:[&#]|$))[^&#]+"
    return F.coalesce(_col(url).rlike(pattern), F.lit(False))


def form_encode(c: str | Column) -> Column:
    """application/x-www-form-urlencoded value: UTF-8 percent-encoding, space as '+'."""
    return F.url_encode(_col(c))
