"""Fuzzy matching of codes at edit distance 1, without a cross join."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    col,
    concat,
    explode,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from wardtally.functions.text import remove_char_at

_NO_WILDCARD = 0


def match_codes_one_edit_apart(
    input_codes: DataFrame, known_codes: DataFrame
) -> DataFrame:
    """Pair each input ``code`` with every known code one insertion, deletion or substitution away.

    Both sides are expanded into patterns: a ``text`` and a wildcard position, ``gap``. An equi-join
    on those patterns yields no false positives. The known code is returned as ``candidate``.
    """
    length, code = F.length("code"), col("code")
    known_patterns = known_codes.select(
        code.alias("candidate"),
        inline(
            array_append(
                _build_patterns(length, lambda pos: (remove_char_at(code, pos), pos)),
                struct(code.alias("text"), lit(_NO_WILDCARD).alias("gap")),
            )
        ),
    )
    substitution_patterns = _build_patterns(
        length, lambda pos: (remove_char_at(code, pos), pos)
    )
    missing_char_patterns = _build_patterns(length + 1, lambda pos: (code, pos))
    extra_char_patterns = _build_patterns(
        length, lambda pos: (remove_char_at(code, pos), lit(_NO_WILDCARD))
    )

    # One edit changes the length by at most 1, so filter by length to avoid expanding long invalid codes.
    candidate_lengths = known_codes.select(
        explode(sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    input_patterns = input_codes.join(
        candidate_lengths, length == col("length"), "semi"
    ).select(
        "*",
        inline(
            concat(substitution_patterns, missing_char_patterns, extra_char_patterns)
        ),
    )
    matches = input_patterns.join(known_patterns, ["text", "gap"]).filter(
        "code <> candidate"
    )
    return matches.select(*input_codes.columns, "candidate").distinct()


def _build_patterns(
    max_position: Column, pattern_func: Callable[[Column], tuple[Column, Column]]
) -> Column:
    """Build an array of ``pattern_func``'s (text, gap) for positions 1 to ``max_position``."""

    def build_pattern_struct(_: Column, index: Column) -> Column:
        text, wildcard_pos = pattern_func(index + 1)
        return struct(text.alias("text"), wildcard_pos.alias("gap"))

    return transform(array_repeat(lit(0), max_position), build_pattern_struct)
