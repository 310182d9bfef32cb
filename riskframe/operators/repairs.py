"""Repairs of risk_data: misspelt labels and risks that were entered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import UNICODE_WHITE_SPACE, description_key, strip_unicode_space
from riskframe.operators.scoring import DOMAINS
from riskframe.policy import Policy
from riskframe.schema import RISK_COLUMNS

#: Spellings of risk types that are known to be mistakes, and what they mean.
MISSPELT_TYPES = {
    "enviromental risk": "Environmental Risk",
    "envioronmental risk": "Environmental Risk",
    "technlogical risk": "Technological Risk",
}


def repaired_label(column: str, labels: tuple[str, ...], misspelt: dict[str, str] | None = None) -> Column:
    """The label that a value stands for when letter case and white space around and inside it don't count, else NULL."""
    plain = F.lower(F.regexp_replace(strip_unicode_space(column), f"[{UNICODE_WHITE_SPACE}]+", " "))
    meant = {**{label.lower(): label for label in labels}, **(misspelt or {})}
    return F.try_element_at(F.create_map(*(F.lit(x) for pair in meant.items() for x in pair)), plain)


def _repairs() -> dict[str, tuple[Column, Column]]:
    """For each labelled column: whether its value is no label, and the label that it stands for."""
    return {
        column: (
            F.col(column).isNotNull() & ~F.col(column).isin(*labels),
            repaired_label(column, labels, MISSPELT_TYPES if column == "risk_type" else None),
        )
        for column, labels in DOMAINS
    }


def label_repairs(risks: DataFrame) -> DataFrame:
    """(id, column_name, old_value, new_value) for each value that is no label; ``new_value`` is NULL beyond repair."""
    found = [
        F.when(wrong, F.struct(F.lit(column).alias("column_name"), F.col(column).alias("old_value"), label.alias("new_value")))
        for column, (wrong, label) in _repairs().items()
    ]
    return risks.select("id", F.explode(F.array_compact(F.array(*found))).alias("repair")).select("id", "repair.*")


def repair_labels(risks: DataFrame) -> DataFrame:
    """``risks`` with each value that can be repaired replaced by its label; ratings are not computed anew."""
    return risks.withColumns({c: F.when(wrong, F.coalesce(label, c)).otherwise(F.col(c)) for c, (wrong, label) in _repairs().items()})


def merged_risks(risks: DataFrame, policy: Policy) -> DataFrame:
    """One row for each group of risks whose descriptions differ in letter case and surrounding white space only.

    The latest risk comes first (then the highest id; without a date last).  It gives id and description; each other
    column takes the first value that isn't NULL.  Ratings are computed from the merged levels.  ``merged_ids`` lists
    the other ids of the group.  Groups are counted before any rows are brought together, and each column is an
    aggregate, so only the list of ids grows with a group.
    """
    keyed = risks.filter("risk_description IS NOT NULL").withColumn("__key", description_key())
    repeated = keyed.groupBy("__key").count().filter("count > 1").select("__key")

    def first(column: str) -> Column:
        value = F.when(F.col(column).isNotNull(), F.struct("date_last_updated", "id", F.col(column).alias("value")))
        return F.max(value)["value"].alias(column)

    groups = keyed.join(repeated, "__key").groupBy("__key").agg(
        F.max(F.struct("date_last_updated", "id", "risk_description")).alias("__first"),
        *(first(c) for c in RISK_COLUMNS if c not in ("id", "risk_description")),
        F.array_sort(F.collect_list("id")).alias("__ids"),
    )
    merged = policy.with_ratings(groups.withColumns({"id": F.col("__first.id"), "risk_description": F.col("__first.risk_description")}))
    return merged.select(*RISK_COLUMNS, F.array_remove("__ids", F.col("id")).alias("merged_ids"))


def replace_merged(risks: DataFrame, merged: DataFrame) -> DataFrame:
    """``risks`` with the merged risks in place of their groups; all others stay as they are."""
    gone = merged.select("id").unionByName(merged.select(F.explode("merged_ids").alias("id")))
    return risks.select(*RISK_COLUMNS).join(gone, "id", "left_anti").select(*RISK_COLUMNS).unionByName(merged.select(*RISK_COLUMNS))
