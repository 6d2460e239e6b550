"""Names reduced to their letters, so that spellings of one name compare equal."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from chronopaie.executors import ship


def letters_only(name: str | None) -> str | None:
    """Lower case, decomposed, then letters only: case, accents, spaces, hyphens and apostrophes don't count."""
    return None if name is None else "".join(filter(str.isalpha, unicodedata.normalize("NFKD", name.lower())))


def name_form(name: Column | str) -> Column:
    """``letters_only`` of a column. Spark has no Unicode decomposition, so this runs in Python, on Arrow batches."""
    ship(__name__)
    return F.pandas_udf(lambda names: pd.Series([letters_only(x) for x in names], dtype=object), "string")(name)
