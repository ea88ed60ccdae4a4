"""Column expressions for text: numbers held as text, codes and term slugs."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, with
# surrounding spaces allowed.
PLAIN_NUMBER = r"^ *[+-]?[0-9]+(\.[0-9]+)? *$"

# What is left of a duration once everything but digits and dots is removed
# must read as a decimal number.
DECIMAL_DIGITS = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Latin letters that Unicode writes as an ASCII letter with accents, and those with a stroke or
# without a dot, which it keeps whole.
_DECOMPOSED = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])}
_PLAIN_LETTERS = {c: d for c, d in _DECOMPOSED.items() if d.isascii()} | dict(zip("ØøŁłĐđĦħŦŧı", "OoLlDdHhTti"))
ACCENTED, UNACCENTED = "".join(_PLAIN_LETTERS), "".join(_PLAIN_LETTERS.values())
# Letters that transliterate to two ASCII letters.
LIGATURES = {"ß": "ss", "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe"}


def as_col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def to_number(c: str | Column) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    c = as_col(c)
    return F.when(c.rlike(PLAIN_NUMBER), F.trim(c).try_cast("double"))


def is_unparseable(c: str | Column) -> Column:
    """True for a non-blank text that is not a plain decimal number."""
    c = as_col(c)
    return c.isNotNull() & (F.trim(c) != "") & ~c.rlike(PLAIN_NUMBER)


def duration_number(c: str | Column) -> Column:
    """Keep only digits and dots and read the rest as a number (units ignored).

    ``P5D`` gives 5, ``PT12H`` 12, ``P1DT12H`` 112 and ``-3`` 3; an empty or
    malformed remainder such as ``1.2.3`` gives null.
    """
    digits = F.regexp_replace(as_col(c), r"[^0-9.]", "")
    return F.when(digits.rlike(DECIMAL_DIGITS), digits.try_cast("double"))


def transliterate(c: str | Column) -> Column:
    """Replace accented Latin letters by their ASCII letters, also where accents are encoded separately."""
    out = F.regexp_replace(F.translate(as_col(c), ACCENTED, UNACCENTED), r"\p{M}", "")
    for src, dst in LIGATURES.items():
        out = F.regexp_replace(out, src, dst)
    return out


# Slug steps, applied in this order when a profile includes them.
_SLUG_STEPS = {
    "paren": (r"\s*\([^)]*\)", ""),
    "spaced_dash": (" - ", "_"),
    "dash": ("-", "_"),
    "slash": ("/| / ", "_"),
    "space": (" ", "_"),
    "comma": (",", "_"),
}

# Which steps each kind of term uses. Runs of underscores are not collapsed.
SLUG_PROFILES = {
    "ethnicity": ("paren", "spaced_dash", "dash", "slash", "space", "comma"),
    "clinical_term": ("paren", "spaced_dash", "slash", "space"),
    "treatment": ("paren", "spaced_dash", "dash", "slash", "space"),
}


def slugify(c: str | Column, profile: str) -> Column:
    """Turn a term into column-name form: ASCII, lower case, underscores."""
    out = F.lower(transliterate(c))
    for step in SLUG_PROFILES[profile]:
        pattern, repl = _SLUG_STEPS[step]
        if step == "slash" or step == "paren":
            out = F.regexp_replace(out, pattern, repl)
        else:
            out = F.replace(out, F.lit(pattern), F.lit(repl))
    return out


def slug_ethnicity(c: str | Column) -> Column:
    """Ethnicity slug; ``n_a``, ``na`` and blank become null."""
    s = slugify(c, "ethnicity")
    return F.when(~s.isin("n_a", "na", ""), s)


def code_slug(c: str | Column) -> Column:
    """Lower-cased code with spaces as underscores (oxygen sources, test codes)."""
    return F.replace(F.lower(as_col(c)), F.lit(" "), F.lit("_"))


def study_of(c: str | Column = "usubjid") -> Column:
    """Study prefix of a subject identifier: its first seven characters."""
    return F.substring(as_col(c), 1, 7)


def decode(c: str | Column, mapping: dict) -> Column:
    """Closed code list: listed codes map to their value, anything else to null."""
    c = as_col(c)
    out = None
    for code, value in mapping.items():
        out = (F.when(c == code, F.lit(value)) if out is None
               else out.when(c == code, F.lit(value)))
    return out


YES_NO = {"Y": True, "N": False}


def yes_no(c: str | Column) -> Column:
    """``Y`` true, ``N`` false, anything else null."""
    return decode(c, YES_NO)
