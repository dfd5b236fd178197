"""Title normalisation and search terms, the text rules Spark has no built-in for.

Spark can trim and fold ASCII case, but not apply Unicode NFKC or full case
folding (``ß`` to ``ss``). Only titles with characters beyond ASCII need those, so
Spark's functions settle the others and Python works on the rest alone.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

_SPACE_RUN = re.compile(r"\s+")


def normalise_title_text(s: str | None) -> str | None:
    """NFKC, full case folding, white-space runs to one space, ends stripped."""
    if s is None:
        return None
    folded = unicodedata.normalize("NFKC", s).casefold()
    return _SPACE_RUN.sub(" ", folded).strip()


@pandas_udf(StringType())
def _normalise_title_udf(s: pd.Series) -> pd.Series:
    return s.map(normalise_title_text, na_action="ignore")


def normalise_title(c: str | Column) -> Column:
    """Column form of :func:`normalise_title_text`."""
    title = F.col(c) if isinstance(c, str) else c
    plain = title.rlike(r"\A[\x00-\x7F]*\z")
    settled = F.btrim(F.regexp_replace(F.lower(title), r"[\x09-\x0D\x1C-\x20]+", " "))
    # Nulls pass through Python untouched, so plain titles are sent as nulls.
    return F.when(plain, settled).otherwise(_normalise_title_udf(F.when(~plain, title)))


class _Separators(dict):
    """Keeps letters, combining marks and digits when it translates a text; all else becomes a space."""

    def __missing__(self, code: int) -> int:
        category = unicodedata.category(chr(code))
        self[code] = code if category[0] in "LM" or category == "Nd" else 0x20
        return self[code]


_SEPARATORS = _Separators()


def search_terms_of(s: str) -> list[str]:
    """The words that a search finds a text by: NFKC, full case folding and NFKC again, then the longest
    runs of letters, combining marks and digits, in order and with repeats."""
    folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", s).casefold())
    return folded.translate(_SEPARATORS).split()


@pandas_udf(ArrayType(StringType()))
def _search_terms_udf(s: pd.Series) -> pd.Series:
    return s.map(search_terms_of, na_action="ignore")


def search_terms(c: str | Column) -> Column:
    """Column form of :func:`search_terms_of`; a NULL text has NULL terms."""
    text = F.col(c) if isinstance(c, str) else c
    plain = text.rlike(r"\A[\x00-\x7F]*\z")
    settled = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda term: term != "")
    return F.when(plain, settled).otherwise(_search_terms_udf(F.when(~plain, text)))


def names_differ(one: pd.Series, other: pd.Series) -> pd.Series:
    """Where two columns of titles differ after normalisation (see :func:`normalise_title_text`)."""
    def normalised(s: pd.Series) -> pd.Series:
        return s.str.normalize("NFKC").str.casefold().str.replace(_SPACE_RUN, " ", regex=True).str.strip()
    return normalised(one) != normalised(other)
