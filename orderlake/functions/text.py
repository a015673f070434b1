"""Text folding for comparing customer names ignoring case and accents.

Spark has no Unicode normalization function, so the folding runs as a pandas
UDF on Arrow batches. Callers apply it to distinct names only, after an
aggregation, never to every order line.
"""

from __future__ import annotations

import unicodedata


def fold_text(s: str | None) -> str | None:
    """Compatibility-decompose (NFKD), drop combining marks, lower-case.

    White space is kept as it is, so 'Zoë X' and 'ZOË X' fold alike while
    'Zoë X ' (trailing space) stays apart.
    """
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


def fold_name(col):
    """Pandas UDF column: the folded form of a name column.

    The UDF body is defined here, with its imports inside, so it travels to
    the Python workers by value and needs nothing but the standard library
    and pandas there.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    def fold_series(names):
        import unicodedata as ud

        def fold(s):
            decomposed = ud.normalize("NFKD", s)
            return "".join(ch for ch in decomposed if not ud.combining(ch)).lower()

        return names.map(fold, na_action="ignore")

    return F.pandas_udf(fold_series, T.StringType())(col)
