"""Column expressions used across the library.

They are built from ``pyspark.sql.functions`` so they stay inside the JVM and
whole-stage code generation; the one exception is ``canonical_method`` (Unicode
decomposition has no built-in), an Arrow-batched pandas UDF meant for the few
distinct spellings of a method, not for every payment row.
"""

from paylens.functions.predicates import (
    created_in_year,
    in_year,
    is_legit_decline,
    month_start,
    seconds_between,
    wall_clock_micros,
    year_bounds,
)
from paylens.functions.text import canonical_method, cleaned_state

__all__ = [
    "canonical_method",
    "cleaned_state",
    "created_in_year",
    "in_year",
    "is_legit_decline",
    "month_start",
    "seconds_between",
    "wall_clock_micros",
    "year_bounds",
]
