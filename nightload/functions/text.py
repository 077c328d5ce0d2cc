"""Trim, normalize and match manually entered text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


@cache
def _build_accent_map() -> dict[str, str]:
    """Map precomposed lowercase accented letters to their base letters."""
    accent_map = {"ς": "σ"}
    for letter in filter(str.islower, map(chr, range(0x80, 0x2000))):
        base, *accents = unicodedata.normalize("NFD", letter)
        if accents:
            accent_map[letter] = base
    return accent_map


def normalize_text_sql(text: str) -> str:
    """Build the SQL for ``folded``, for embedding in other SQL expressions."""
    accented_chars, base_chars = map("".join, zip(*_build_accent_map().items()))
    lowered = f"lower(rtrim({text}))"
    unaccented = rf"regexp_replace(translate({lowered}, '{accented_chars}', '{base_chars}'), r'\p{{Mn}}', '')"
    return f"if(octet_length({text}) = length({text}), {lowered}, {unaccented})"


def folded(text: str) -> Column:
    """Lowercase the text and strip accents and trailing spaces. Leading spaces are preserved.

    An accent-insensitive collation would be equivalent, but tasks on an executor contend for its
    shared collator. This returns a plain string, which supports hash joins and hash aggregation.
    """
    return F.expr(normalize_text_sql(text))


def normalize_identifier(name: Column | str) -> Column:
    """Trim and lowercase a table or column name to match the warehouse naming convention."""
    return F.lower(F.trim(name))


def fully_matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this rejects a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))
