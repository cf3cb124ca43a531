"""The seven standard age bands shared by all years, and mappings from raw labels."""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    map_from_arrays,
    try_element_at,
    when,
    zeroifnull,
)

# Standard bands in order; `85<` means 85 and over. All but the last have an upper bound.
BANDS = ("<1", "1-14", "15-44", "45-64", "65-74", "75-84", "85<")
UPPER_BOUNDS = (1, 14, 44, 64, 74, 84)
BAND_STARTS = (0, 1, 15, 45, 65, 75, 85)

# Labels used in earlier years, mapped to their standard equivalents.
LEGACY_LABELS = {"Under 1 year": "<1", "01-14": "1-14", "85+": "85<"}

# The current year's twenty fine-grained bands, with the bounds from their labels. The last is open-ended.
OPEN_BAND_START = 90
FINE_BANDS = {
    "<1": (0, 1),
    "1-4": (1, 4),
    **{f"{age}-{age + 4}": (age, age + 4) for age in range(5, OPEN_BAND_START, 5)},
    "90+": (OPEN_BAND_START, OPEN_BAND_START),
}


def close_open_band(
    lower: Column, upper: Column, open_band_start: int = OPEN_BAND_START
) -> Column:
    """Return the upper bound, substituting the lower bound for the open-ended band."""
    return when(lower == open_band_start, lower).otherwise(upper)


def band_code(upper: Column, bounds: Sequence[int] = UPPER_BOUNDS) -> Column:
    """Return the 1-based index of the band containing `upper`, or null if it is below the first bound."""
    code = when(upper < bounds[0], None)
    for index, bound in enumerate(bounds, 1):
        code = code.when(upper <= bound, index)
    return code.when(upper > bounds[-1], len(bounds) + 1)


def fine_band(lower: Column, upper: Column) -> Column:
    """Look up a fine-grained band by its bounds, regardless of label spelling; return null if none matches."""
    bounds = lit([[float(bound) for bound in pair] for pair in FINE_BANDS.values()])
    return try_element_at(
        map_from_arrays(bounds, lit(list(FINE_BANDS))), array(zeroifnull(lower), upper)
    )


def fine_bands_in(band: Column) -> Column:
    """Return the fine-grained bands within a standard band, or null for any other label."""
    band_groups = [[] for _ in BANDS]
    for label, (_, upper) in FINE_BANDS.items():
        band_groups[bisect_left(UPPER_BOUNDS, upper)].append(label)
    return try_element_at(map_from_arrays(lit(list(BANDS)), lit(band_groups)), band)
