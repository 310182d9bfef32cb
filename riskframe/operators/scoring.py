"""Row-wise scoring: level scores, matrix ratings, rating audits, labels, colours and domain checks.

Each operator is a projection over the risk rows (ratings index the policy's
25-cell scoring matrix, held as a literal array), so it runs in one pass with no
join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import strict_ymd_date
from riskframe.functions.labels import (
    ADEQUACY_VALUES,
    DIRECTION_VALUES,
    LEVELS,
    OPPORTUNITY_VALUES,
    RATINGS,
    RISK_TYPES,
    STATUS_VALUES,
    colour_of_adequacy,
    colour_of_direction,
    colour_of_rating,
    level_score,
    opportunity_label,
)
from riskframe.policy import Policy

LEVEL_COLUMNS: tuple[str, ...] = (
    "inherent_risk_probability",
    "inherent_risk_impact",
    "residual_risk_probability",
    "residual_risk_impact",
)


def level_scores(df: DataFrame) -> DataFrame:
    """``id`` and the 1-5 score of each level column (``<column>_num``); NULL for non-labels."""
    return df.select("id", *[level_score(c).alias(f"{c}_num") for c in LEVEL_COLUMNS])


def rate_risks(df: DataFrame, policy: Policy) -> DataFrame:
    """Recompute both stage ratings from the level labels with the scoring matrix.

    Returns ``id, inherent_rating, residual_rating``; stored ratings are ignored.
    """
    base = df.select("id", *LEVEL_COLUMNS)
    rated = policy.rating_of(
        base, F.col("inherent_risk_probability"), F.col("inherent_risk_impact"), "inherent_rating"
    )
    rated = policy.rating_of(
        rated, F.col("residual_risk_probability"), F.col("residual_risk_impact"), "residual_rating"
    )
    return rated.select("id", "inherent_rating", "residual_rating")


def rating_mismatches(df: DataFrame, policy: Policy) -> DataFrame:
    """Stored ratings that disagree with the scoring matrix, one row per (id, stage).

    Only cells the matrix can rate are audited; a NULL or misspelt stored rating
    counts as a mismatch.  Both stages come from one pass over the rows.
    """
    stages = df.select(
        "id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(stage).alias("stage"),
                        F.col(f"{stage}_risk_probability").alias("p_label"),
                        F.col(f"{stage}_risk_impact").alias("i_label"),
                        F.col(f"{stage}_risk_rating").alias("stored_rating"),
                    )
                    for stage in ("inherent", "residual")
                ]
            )
        ).alias("s"),
    ).select("id", "s.*")
    rated = policy.rating_of(stages, F.col("p_label"), F.col("i_label"), "computed_rating")
    return rated.filter(
        F.col("computed_rating").isNotNull() & ~F.col("stored_rating").eqNullSafe(F.col("computed_rating"))
    ).select(
        "id",
        "stage",
        level_score("p_label").alias("probability"),
        level_score("i_label").alias("impact"),
        "stored_rating",
        "computed_rating",
    )


def opportunity_labels(df: DataFrame) -> DataFrame:
    """``id, opportunity_label``: 'Opportunities' for 'Yes', 'Threats' for 'No', else NULL."""
    return df.select("id", opportunity_label("opportunity_type").alias("opportunity_label"))


def traffic_lights(df: DataFrame) -> DataFrame:
    """Highlight colours of both stored ratings, control adequacy and risk direction."""
    return df.select(
        "id",
        colour_of_rating("inherent_risk_rating").alias("inherent_color"),
        colour_of_rating("residual_risk_rating").alias("residual_color"),
        colour_of_adequacy("adequacy").alias("adequacy_color"),
        colour_of_direction("direction").alias("direction_color"),
    )


# Enumerated columns and their allowed values, in the order bad columns are reported.
DOMAINS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("risk_type", RISK_TYPES),
    ("inherent_risk_probability", LEVELS),
    ("inherent_risk_impact", LEVELS),
    ("residual_risk_probability", LEVELS),
    ("residual_risk_impact", LEVELS),
    ("inherent_risk_rating", RATINGS),
    ("residual_risk_rating", RATINGS),
    ("adequacy", ADEQUACY_VALUES),
    ("direction", DIRECTION_VALUES),
    ("status", STATUS_VALUES),
    ("opportunity_type", OPPORTUNITY_VALUES),
)


def validate_domains(df: DataFrame, domains=DOMAINS) -> DataFrame:
    """Quarantine report: ``id, bad_columns`` for rows with NULL or out-of-list enumerated values."""
    flags = [
        F.when(F.col(c).isNull() | ~F.col(c).isin(*allowed), F.lit(c)) for c, allowed in domains
    ]
    return (
        df.select("id", F.array_compact(F.array(*flags)).alias("bad_columns"))
        .filter(F.size("bad_columns") > 0)
    )


def parse_upload_dates(df: DataFrame) -> DataFrame:
    """``seq, date_text, date_last_updated`` for uploaded lines; unparseable text gives NULL."""
    return df.select(
        "seq",
        F.col("date_last_updated").alias("date_text"),
        strict_ymd_date("date_last_updated").alias("date_last_updated"),
    )


def coerce_dates(df: DataFrame, column: str = "date_last_updated", fmt: str | None = None) -> DataFrame:
    """Replace a typed date column by its parse, NULL when the text is not a date.

    By default only ``yyyy-M-d`` is accepted (see :func:`strict_ymd_date`); ``fmt``
    names another Spark datetime pattern, such as ``dd/MM/yyyy``, for sources that
    write dates another way.
    """
    parsed = strict_ymd_date(column) if fmt is None else F.try_to_date(F.col(column), F.lit(fmt))
    return df.withColumn(column, parsed)
