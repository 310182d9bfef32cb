"""Apply a batch of logged changes: authorize, then insert, update and delete.

All changes of a batch match the snapshot as it was before the batch.  Refused
changes are returned separately so they can be kept in a side table with their seq.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators import changes as ch
from riskframe.operators.accounts import DECISION_COLUMNS, authorize_changes, screen_changes
from riskframe.sources.storage import materialize
from riskframe.policy import Policy
from riskframe.schema import REGISTER_COLUMNS, RISK_COLUMNS


@dataclass(frozen=True)
class BatchResult:
    snapshot: DataFrame
    refused: DataFrame


def refused_changes(changes: DataFrame, accounts: DataFrame, table: str | None = None) -> DataFrame:
    """Authorization decisions of the changes that may not be made (``seq`` kept)."""
    decisions = authorize_changes(changes, accounts).filter(~F.col("allowed"))
    return decisions if table is None else decisions.filter(F.col("target_table") == F.lit(table))


def screened_batch(changes: DataFrame, accounts: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Accepted changes (change columns) and refusals (decisions) of ``table``, screened once.

    The screened batch is written once, so the deletes, updates, inserts and the
    refusal table all read it instead of deduplicating and authorizing the log again.
    """
    screened = screen_changes(changes.filter(F.col("target_table") == F.lit(table)), accounts).transform(materialize)
    ok = screened.filter("allowed").select(*changes.columns)
    refused = screened.filter(~F.col("allowed")).select(*DECISION_COLUMNS)
    return ok, refused


def apply_risk_changes(risks: DataFrame, changes: DataFrame, accounts: DataFrame, policy: Policy) -> BatchResult:
    """Next risk_data snapshot after the authorized changes of one batch.

    Deletes and updates match descriptions as stored before the batch, and inserts
    are checked against those descriptions too.
    """
    ok, refused = screened_batch(changes, accounts, "risk_data")
    survivors = ch.delete_risks(risks, ok)
    updated = ch.update_risks(survivors, ok, policy)
    inserted = ch.insert_new_risks(risks, ok, policy).select(*RISK_COLUMNS)
    return BatchResult(updated.unionByName(inserted), refused)


def apply_register_changes(register: DataFrame, changes: DataFrame, accounts: DataFrame, policy: Policy) -> BatchResult:
    """Next stored register after the authorized register changes: patches, deletes, then appends."""
    ok, refused = screened_batch(changes, accounts, "risk_register")
    patched = ch.patch_register(register, ok)
    kept = ch.delete_from_register(patched, ok)
    # Deletes match descriptions before the batch; patches never change the description.
    out = kept.unionByName(ch.register_insertions(ok, policy))
    return BatchResult(out.select(*REGISTER_COLUMNS), refused)
