"""Text expressions: cell cleaning, postal keys and neighborhood names.

All functions take and return Spark ``Column`` objects built from
built-in functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from transferlake import config

# Characters Python's str.strip() removes: Unicode white space plus the
# ASCII information separators.
UNICODE_WHITESPACE = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# White space as the name-cleaning rules see it (no vertical tab).
NAME_WHITESPACE = r" \t\n\f\r"

# Word characters for whole-word abbreviation matches (ASCII only).
_WORD = "A-Za-z0-9_"


# The same characters as a plain set, for the native trim.
WHITESPACE_CHARS = ("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(cp) for cp in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")


_WS_SQL = "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE_CHARS)
_WS_SET_SQL = ", ".join(f"'\\u{ord(ch):04x}'" for ch in WHITESPACE_CHARS)


def strip_cell_sql(name: str) -> str:
    """SQL for :func:`strip_cell` of column ``name``."""
    c = f"`{name}`"
    return (f"nullif(CASE WHEN substr({c}, 1, 1) IN ({_WS_SET_SQL}) OR substr({c}, -1, 1) IN ({_WS_SET_SQL}) "
            f"THEN trim(BOTH '{_WS_SQL}' FROM {c}) ELSE {c} END, '')")


def strip_cell(c: Column | str) -> Column:
    """Strip edge Unicode white space; empty text becomes NULL.

    Most cells have no edge white space, so the trim only runs when the
    first or last character is white space. A column name builds the
    expression as one SQL fragment, which is cheaper to plan.
    """
    if isinstance(c, str):
        return F.expr(strip_cell_sql(c))
    edges = list(WHITESPACE_CHARS)
    padded = F.substring(c, 1, 1).isin(edges) | F.substring(c, -1, 1).isin(edges)
    stripped = F.when(padded, F.trim(c, F.lit(WHITESPACE_CHARS))).otherwise(c)
    return F.nullif(stripped, F.lit(""))


def trim_space_separators(c: Column) -> Column:
    """Strip edge space separators (space, no-break space...); keeps empty text."""
    return F.regexp_replace(c, r"\A\p{Zs}+|\p{Zs}+\z", "")


def postal_key(c: Column, width: int = 8) -> Column:
    """Normalize a postal code for lookup.

    NULL becomes empty, only the first non-digit character is removed,
    and the result is left-padded with zeros or cut to ``width``.
    """
    first_removed = F.regexp_replace(F.coalesce(c, F.lit("")), r"^([0-9]*)[^0-9]", "$1")
    return F.lpad(first_removed, width, "0")


def _first_whole_word(word: str) -> str:
    return rf"(?s)^(.*?)(?<![{_WORD}]){word}(?![{_WORD}])"


def _every_whole_word(word: str) -> str:
    return rf"(?<![{_WORD}]){word}(?![{_WORD}])"


def expand_abbreviations(c: Column, every_match: bool = False) -> Column:
    """Apply the ordered abbreviation rules, each to its first (or every) whole-word match."""
    for short, full in config.ABBREVIATION_RULES:
        if every_match:
            c = F.regexp_replace(c, _every_whole_word(short), full)
        else:
            c = F.regexp_replace(c, _first_whole_word(short), rf"$1{full}")
    return c


def _default_if_blank(c: Column) -> Column:
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(config.UNKNOWN_NEIGHBORHOOD))


def canonical_name(c: Column) -> Column:
    """Canonical neighborhood name as Silver stores it.

    Partial accent folding, upper case, the first white-space run
    collapsed to one space, spaces trimmed, then each abbreviation rule
    applied to its first whole-word match. NULL or empty gives the
    unknown-neighborhood name.
    """
    folded = F.upper(F.translate(c, config.PARTIAL_FOLD_FROM, config.PARTIAL_FOLD_TO))
    collapsed = F.regexp_replace(folded, rf"^([^{NAME_WHITESPACE}]*)[{NAME_WHITESPACE}]+", "$1 ")
    trimmed = F.trim(collapsed)
    return _default_if_blank(expand_abbreviations(trimmed))


def _diacritic_table() -> tuple[str, str]:
    """Letters that decompose into an ASCII letter plus combining marks.

    Built from Unicode decomposition over the Latin blocks, so every
    accented Latin letter maps to its plain letter.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x0250):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)
        if len(base) > 1 and base[0].isascii() and base[0].isalpha() and all(
            unicodedata.combining(m) for m in base[1:]
        ):
            src.append(ch)
            dst.append(base[0])
    for cp in range(0x1E00, 0x1F00):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)
        if len(base) > 1 and base[0].isascii() and base[0].isalpha():
            src.append(ch)
            dst.append(base[0])
    return "".join(src), "".join(dst)


DIACRITIC_FROM, DIACRITIC_TO = _diacritic_table()


def remove_diacritics(c: Column) -> Column:
    """Map every accented Latin letter to its plain letter and drop stray combining marks."""
    return F.regexp_replace(F.translate(c, DIACRITIC_FROM, DIACRITIC_TO), r"\p{M}+", "")


def full_canonical_name(c: Column) -> Column:
    """Neighborhood name with full cleaning: every accent removed, every
    white-space run collapsed and every abbreviation expanded."""
    upper = remove_diacritics(F.upper(remove_diacritics(c)))
    collapsed = F.trim(F.regexp_replace(upper, r"[\s\p{Z}]+", " "))
    return _default_if_blank(expand_abbreviations(collapsed, every_match=True))
