"""Name normalisation for matching plan and customer names.

Spark has no built-in Unicode normalisation, so NFKC and full case folding
run in a vectorised pandas UDF (Arrow batches, no per-row JVM round trip).
Trimming and collapsing white space stay in Spark expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfkc_casefold(s: pd.Series) -> pd.Series:
    return s.map(
        lambda v: None if v is None else unicodedata.normalize("NFKC", v).casefold(),
        na_action="ignore",
    )


def collapse_blanks(col) -> Column:
    """Trim white space at both ends and turn inner runs into one blank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def name_key(col) -> Column:
    """Comparison key of a name: NFKC, case-folded, trimmed, blanks collapsed.

    Case, padding and composed versus decomposed accents do not change it.
    """
    from pyspark.sql import SparkSession

    from tidemark.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    c = F.col(col) if isinstance(col, str) else col
    return collapse_blanks(_nfkc_casefold(c))
