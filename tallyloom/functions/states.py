"""US state labels read from free-text locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions import as_col

# The 50 US state postal codes in the order used by the state counts, with
# "SF" standing where South Dakota's "SD" belongs and no "DC".  Results must
# keep this exact list, so it is stated verbatim.
STATE_CODES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN",
    "IA", "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV",
    "NH", "NJ", "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SF", "TN",
    "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
)

NULL_OR_EMPTY = "NullOrEmpty"
UNKNOWN = "Unknown"


def state_label(location, codes=STATE_CODES) -> Column:
    """Label a location: its first whitespace piece that is a state code.

    The text is upper-cased and cut at every single white-space character,
    so 'Boston, MA' is MA while 'Austin,TX' is Unknown.  Missing or empty
    text is NullOrEmpty.
    """
    c = as_col(location)
    vocabulary = F.array(*[F.lit(code) for code in codes])
    pieces = F.split(F.upper(c), r"\s", -1)
    first_hit = F.get(F.filter(pieces, lambda p: F.array_contains(vocabulary, p)), 0)
    return (F.when(c.isNull() | (c == ""), F.lit(NULL_OR_EMPTY))
            .otherwise(F.coalesce(first_hit, F.lit(UNKNOWN))))
