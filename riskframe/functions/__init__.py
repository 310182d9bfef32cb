"""Column expressions shared by the operators: label scores, rating ranks, strict date parsing, text keys.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen
and need no Python worker.
"""

from riskframe.functions.labels import (
    LEVELS,
    RATINGS,
    ADEQUACY_VALUES,
    DIRECTION_VALUES,
    STATUS_VALUES,
    OPPORTUNITY_VALUES,
    RISK_TYPES,
    level_score,
    rating_rank,
    rating_from_rank,
    is_rating,
    opportunity_label,
    is_opportunity,
    colour_of_rating,
    colour_of_adequacy,
    colour_of_direction,
)
from riskframe.functions.dates import strict_ymd_date
from riskframe.functions.text import trim_spaces, strip_unicode_space, description_key

__all__ = [
    "LEVELS",
    "RATINGS",
    "ADEQUACY_VALUES",
    "DIRECTION_VALUES",
    "STATUS_VALUES",
    "OPPORTUNITY_VALUES",
    "RISK_TYPES",
    "level_score",
    "rating_rank",
    "rating_from_rank",
    "is_rating",
    "opportunity_label",
    "is_opportunity",
    "colour_of_rating",
    "colour_of_adequacy",
    "colour_of_direction",
    "strict_ymd_date",
    "trim_spaces",
    "strip_unicode_space",
    "description_key",
]
