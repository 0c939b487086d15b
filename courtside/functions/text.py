"""Text helpers without a Spark built-in."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column) -> Column:
    """Unicode NFC normalisation (composed accents), Arrow-batched.

    Spark SQL has no normalisation function; callers apply this to distinct
    values only, so the Python step sees a small fraction of the rows.
    """
    return _nfc(c)
