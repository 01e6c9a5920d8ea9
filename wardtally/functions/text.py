"""Normalisation of manually entered text for fuzzy matching. Reports always use exact matching."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_union,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    substr,
    translate,
    when,
)

_CATEGORY_CODE_LENGTH = 3
_CODE_FILLER = "X"


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Map every character that decomposes to an ASCII letter to that letter in lower case.

    Spark has no Unicode normalisation, but a translation table keeps the work in the JVM.
    No character outside the Basic Multilingual Plane decomposes to ASCII.
    """
    bases = {
        chr(codepoint): unicodedata.normalize("NFD", chr(codepoint))[0]
        for codepoint in range(0x10000)
    }
    mapping = {
        char: base.lower()
        for char, base in bases.items()
        if base in string.ascii_letters
    }
    return "".join(mapping), "".join(mapping.values())


def normalise_text(text: str | Column) -> Column:
    """Strip accents, convert to lower case and keep only ASCII letters and digits."""
    return regexp_replace(
        translate(text, *_build_accent_translation()), "[^a-z0-9]+", ""
    )


def normalise_words(text: str | Column) -> Column:
    """Split text into words, each normalised as in :func:`normalise_text`."""
    unaccented = regexp_replace(
        translate(text, *_build_accent_translation()), r"\p{M}+", ""
    )
    return regexp_extract_all(unaccented, lit("[a-z0-9]+"), 0)


def extract_word_ngrams(text: str | Column, ngram_size: int) -> Column:
    """Return the distinct normalised words and the character n-grams within each word.

    The n-grams let words with the same stem but different suffixes match.
    """
    words = normalise_words(text)
    ngram_pattern = lit(f"(?=([a-z0-9]{{{ngram_size}}}))")
    return array_union(
        words, regexp_extract_all(array_join(words, " "), ngram_pattern, 1)
    )


def normalise_code(code: str | Column) -> Column:
    """Convert a code to the catalog format, e.g. ``j18.9`` to ``J189`` and ``J00`` to ``J00X``."""
    alphanumeric = regexp_replace(code, "[^A-Za-z0-9]+", "")
    upper = translate(alphanumeric, string.ascii_lowercase, string.ascii_uppercase)
    padded = concat(upper, lit(_CODE_FILLER))
    return when(length(upper) == _CATEGORY_CODE_LENGTH, padded).otherwise(upper)


def remove_char_at(text: str | Column, position: Column) -> Column:
    """Remove the character at the 1-based ``position``."""
    return concat(left(text, position - 1), substr(text, position + 1))
