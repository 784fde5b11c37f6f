"""Unicode normalisation, which Spark has no built-in expression for.

The helper runs as an Arrow-batched pandas function: a vectorised call per
batch of values, executed on the executors next to the data.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tasks run this module's functions; ship their code with the task so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


_nfc_udf = F.pandas_udf(_nfc, "string")


def nfc(c: Column | str) -> Column:
    """The text in Unicode normalisation form C (composed characters)."""
    return _nfc_udf(F.col(c) if isinstance(c, str) else c)
