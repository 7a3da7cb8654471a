"""Text cleaning expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Leading or trailing white space of any kind (Unicode aware).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces too)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def cleaned_state(c) -> Column:
    """State text with surrounding white space removed, upper-cased."""
    return F.upper(trimmed(c))


def _canonical(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.strip())
    plain = "".join(ch for ch in decomposed if not unicodedata.combining(ch)).upper()
    return "CARTAO_CREDITO" if plain == "CARTAO" else plain


@pandas_udf(T.StringType())
def canonical_method_udf(methods: pd.Series) -> pd.Series:
    return methods.map(_canonical)


def canonical_method(c) -> Column:
    """Canonical payment method: trimmed, accents removed, upper case.

    Accents are removed by Unicode canonical decomposition with the combining
    marks dropped, which Spark has no built-in for, so this is an Arrow-batched
    pandas UDF. Apply it after reducing to distinct spellings (there are only a
    handful), not per payment row. ``CARTAO`` becomes ``CARTAO_CREDITO``.
    """
    return canonical_method_udf(_col(c))
