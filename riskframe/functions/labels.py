"""Enumerated labels of a risk record and the expressions that score, rank and colour them.

Labels compare as exact text everywhere: a recased or padded variant such as
``'high'`` or ``'High '`` is not a label and scores or ranks as NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probability and impact levels, lowest first; a level's score is its position (1-5).
LEVELS: tuple[str, ...] = ("Very Low", "Low", "Medium", "High", "Very High")

# Risk ratings, lowest first; a rating's rank is its position (1-4).
RATINGS: tuple[str, ...] = ("Low", "Moderate", "High", "Critical")

# Allowed values of the other enumerated risk columns.
ADEQUACY_VALUES: tuple[str, ...] = ("Weak", "Acceptable", "Strong")
DIRECTION_VALUES: tuple[str, ...] = ("Increasing", "Decreasing", "Stable")
STATUS_VALUES: tuple[str, ...] = ("Open", "Closed")
OPPORTUNITY_VALUES: tuple[str, ...] = ("No", "Yes")

# The twelve risk types the entry forms offer, each stored with a " Risk" suffix.
RISK_TYPES: tuple[str, ...] = tuple(
    f"{t} Risk"
    for t in (
        "Strategic",
        "Operational",
        "Compliance",
        "Reputational",
        "Financial",
        "Regulatory",
        "Environmental",
        "Human Resource",
        "Supply Chain",
        "Ethical",
        "Technological",
        "Public Health",
    )
)

# Traffic-light colours used to highlight ratings, control adequacy and risk direction.
RATING_COLOURS: Mapping[str, str] = {"Low": "green", "Moderate": "yellow", "High": "orange", "Critical": "red"}
ADEQUACY_COLOURS: Mapping[str, str] = {"Weak": "orange", "Acceptable": "yellow", "Strong": "green"}
DIRECTION_COLOURS: Mapping[str, str] = {"Increasing": "orange", "Decreasing": "yellow", "Stable": "green"}


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _position(c: Column | str, values: Sequence[str]) -> Column:
    """1-based position of ``c`` in ``values`` by exact match; NULL when absent or NULL."""
    c = _as_col(c)
    expr = None
    for i, v in enumerate(values, start=1):
        expr = F.when(c == F.lit(v), F.lit(i)) if expr is None else expr.when(c == F.lit(v), F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def _lookup(c: Column | str, mapping: Mapping[str, str]) -> Column:
    c = _as_col(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(None).cast("string"))


def level_score(c: Column | str) -> Column:
    """Score 1-5 of a probability or impact label; NULL for anything but an exact label."""
    return _position(c, LEVELS)


def rating_rank(c: Column | str) -> Column:
    """Rank 1-4 of a rating label (Low < Moderate < High < Critical); NULL otherwise.

    Ratings must be compared by rank: the alphabetical maximum of the labels would be
    ``'Moderate'``.
    """
    return _position(c, RATINGS)


def rating_from_rank(c: Column | str) -> Column:
    """Inverse of :func:`rating_rank`."""
    c = _as_col(c)
    expr = None
    for i, v in enumerate(RATINGS, start=1):
        expr = F.when(c == F.lit(i), F.lit(v)) if expr is None else expr.when(c == F.lit(i), F.lit(v))
    return expr.otherwise(F.lit(None).cast("string"))


def is_rating(c: Column | str) -> Column:
    """True when ``c`` is exactly one of the four rating labels (NULL-safe: false for NULL)."""
    return F.coalesce(_as_col(c).isin(*RATINGS), F.lit(False))


def is_opportunity(c: Column | str = "opportunity_type") -> Column:
    """True when the opportunity flag is exactly 'Yes'; NULL and variants are threats or unknown."""
    return F.coalesce(_as_col(c) == F.lit("Yes"), F.lit(False))


def opportunity_label(c: Column | str = "opportunity_type") -> Column:
    """'Opportunities' for 'Yes', 'Threats' for 'No', NULL for anything else."""
    return _lookup(c, {"Yes": "Opportunities", "No": "Threats"})


def colour_of_rating(c: Column | str) -> Column:
    return _lookup(c, RATING_COLOURS)


def colour_of_adequacy(c: Column | str) -> Column:
    return _lookup(c, ADEQUACY_COLOURS)


def colour_of_direction(c: Column | str) -> Column:
    return _lookup(c, DIRECTION_COLOURS)
