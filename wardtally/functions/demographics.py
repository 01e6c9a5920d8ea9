"""Age band and sex dimensions for the morbidity tables."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

UNKNOWN = "unknown"

# Inclusive lower and upper bounds of each band, in years.
AGE_BANDS = ((0, 4), (5, 14), (15, 44), (45, 59), (60, 120))


def clean_age(age_col: str = "age") -> Column:
    """Replace out-of-range ages, such as the placeholders -1 and 999, with null."""
    age = col(age_col)
    return when(age.between(AGE_BANDS[0][0], AGE_BANDS[-1][1]), age)


def age_band(age_col: str = "age") -> Column:
    """Map an age to its band, such as ``15-44``, or to ``unknown`` if no band matches."""
    age = col(age_col)
    bands = [
        when(age.between(lower, upper), f"{lower}-{upper}")
        for lower, upper in AGE_BANDS
    ]
    return coalesce(*bands, lit(UNKNOWN))


def normalise_sex(sex_col: str = "sex") -> Column:
    """Normalise to ``F`` or ``M``, ignoring case. Any other value becomes ``unknown``."""
    sex = col(sex_col)
    return (
        when(sex.isin("F", "f"), "F").when(sex.isin("M", "m"), "M").otherwise(UNKNOWN)
    )
