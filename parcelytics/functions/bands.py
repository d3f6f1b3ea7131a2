"""Turning a number into a labelled band, the building block of every segment column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(
    c: Column | str,
    cuts: Sequence[float],
    labels: Sequence[str],
    *,
    upper_inclusive: bool = False,
) -> Column:
    """Label ``c`` by the interval of ``cuts`` it falls in; NULL stays NULL.

    With ``len(labels) == len(cuts) + 1`` the last label is open-ended. With
    ``len(labels) == len(cuts)`` the last cut is a ceiling and values above it get NULL.
    ``upper_inclusive`` puts a value equal to a cut in the lower band (``<= cut``); otherwise
    it belongs to the upper one (``< cut`` for the lower band).
    """
    c = F.col(c) if isinstance(c, str) else c
    if len(labels) not in (len(cuts), len(cuts) + 1):
        raise ValueError("need one label per cut, plus one for an open top band")
    expr = None
    for cut, label in zip(cuts, labels):
        test = (c <= F.lit(cut)) if upper_inclusive else (c < F.lit(cut))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    if len(labels) == len(cuts) + 1:
        expr = expr.when(c.isNotNull(), F.lit(labels[-1]))
    return expr
