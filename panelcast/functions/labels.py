"""Column builders that attach display labels and sentences."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.config import FAMILY_RULES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_by_substring(c, rules=FAMILY_RULES) -> Column:
    """Label of the first rule whose text the lower-cased value contains, else the value itself.

    Rules are tried in order and are loose by design: ``'county'`` contains ``'co'``.
    """
    x = _col(c)
    low = F.lower(x)
    expr = None
    for needle, label in rules:
        cond = low.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(x) if expr is not None else x


def map_labels(c, mapping: dict) -> Column:
    """Mapped label of a code, null when the code is unknown."""
    m = F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])
    return F.try_element_at(m, _col(c))


def effect_sentence(family, outcome, change) -> Column:
    """``'A 10% rise in F is predicted to cause a X% DIR in O.'``, null when change is null.

    ``X`` is ``|change|`` rounded half-even to two decimals; only a positive
    change reads as an increase.
    """
    ch = _col(change)
    size = F.format_string("%.2f", F.bround(F.abs(ch), 2))
    direction = F.when(ch > 0, F.lit("increase")).otherwise(F.lit("decrease"))
    sentence = F.concat(
        F.lit("A 10% rise in "),
        _col(family),
        F.lit(" is predicted to cause a "),
        size,
        F.lit("% "),
        direction,
        F.lit(" in "),
        _col(outcome),
        F.lit("."),
    )
    return F.when(ch.isNotNull(), sentence)
