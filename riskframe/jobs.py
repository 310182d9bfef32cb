"""Runnable jobs: each reads the register tables from a folder and returns its result.

Every job takes ``(spark, tables)``, where ``tables`` is a folder holding
``risk_data.parquet``, ``appetite.parquet`` and the other tables, plus keyword
parameters whose defaults are the example values used in the documentation and
tests (a reporting day of 2025-06-30, the 'Quality Assurance' unit, and so on).
Jobs that publish results write them to new folders under ``out_dir`` (default:
the shared output folder, see :func:`riskframe.sources.storage.shared_dir`) and
return the written table, so the returned frame is exactly what was published.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections import OrderedDict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import accounts as acc
from riskframe.operators import appetite as app
from riskframe.operators import changes as ch
from riskframe.operators import filters as flt
from riskframe.operators import heatmap as hm
from riskframe.operators import kpis
from riskframe.operators import ordering as order
from riskframe.operators import lookalikes, quality
from riskframe.operators import renames, repairs
from riskframe.operators import scoring
from riskframe.operators import summaries as summ
from riskframe.plans import batches, tabs, units
from riskframe.plans import histories, loads, replay
from riskframe.policy import Policy
from riskframe.schema import OPTIONAL_RISK_COLUMNS, RISK_COLUMNS, RISK_SCHEMA, conform_schema
from riskframe.sources import storage
from riskframe.sources.tables import (
    read_account_changes,
    read_accounts,
    read_appetite,
    read_changes,
    read_matrix,
    read_register,
    read_risks,
    read_upload,
    table_path,
)
from riskframe.streaming import change_log, reminders

REPORT_DAY = _dt.date(2025, 6, 30)
EXAMPLE_UNIT = "Quality Assurance"
EXAMPLE_OWNER = "Director of Operations"
EXAMPLE_DESCRIPTION = "Unplanned outage of the central case-management platform – Head office"


# Recently loaded policies, keyed by session, policy name and the identity of the
# policy tables' files; a changed file has a new identity and is read again.
_POLICIES: OrderedDict[tuple, tuple[SparkSession, Policy]] = OrderedDict()
_MAX_CACHED_POLICIES = 32


def policy(spark: SparkSession, tables: str, name: str = "default") -> Policy:
    """The named appetite policy with the scoring and display matrices.

    Policy tables are small constants, so each version of them is read once per
    session and reused by every job that needs it.
    """
    files = _fingerprint(spark, [table_path(tables, "appetite"), table_path(tables, "rating_matrix")])
    key = (id(spark), name, files)
    cached = _POLICIES.get(key)
    if cached is not None and cached[0] is spark:
        _POLICIES.move_to_end(key)
        return cached[1]
    loaded = Policy(name, lambda: read_appetite(spark, tables), lambda: read_matrix(spark, tables))
    _POLICIES[key] = (spark, loaded)
    while len(_POLICIES) > _MAX_CACHED_POLICIES:
        _POLICIES.popitem(last=False)
    return loaded


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return storage.new_output_dir(spark, name, out_dir)


def _publish(df: DataFrame, folder: str, csv: bool = False) -> DataFrame:
    """Write ``df`` once as a table under ``folder``; optionally export that table as CSV."""
    table = storage.write_snapshot(df, f"{folder}/table")
    if csv:
        storage.export_csv(table, f"{folder}/csv")
    return table


# ---------------------------------------------------------------- row-wise scoring


def level_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric 1-5 scores of the four probability and impact labels of every risk."""
    return scoring.level_scores(read_risks(spark, tables))


def rate_risks(spark: SparkSession, tables: str) -> DataFrame:
    """Both stage ratings recomputed from the level labels with the scoring matrix."""
    return scoring.rate_risks(read_risks(spark, tables), policy(spark, tables))


def rating_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Stored ratings that disagree with the scoring matrix."""
    return scoring.rating_mismatches(read_risks(spark, tables), policy(spark, tables))


def appetite_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Appetite list, ceiling, excess, opportunity and register flags per risk (default policy)."""
    return app.appetite_flags(read_risks(spark, tables), policy(spark, tables))


def attach_appetite(spark: SparkSession, tables: str) -> DataFrame:
    """Every risk with its type's accepted ratings (default policy)."""
    return app.attach_appetite(read_risks(spark, tables).select("id", "risk_type"), policy(spark, tables))


def parse_upload_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Typed dates of uploaded lines parsed strictly."""
    return scoring.parse_upload_dates(read_upload(spark, tables))


def opportunity_labels(spark: SparkSession, tables: str) -> DataFrame:
    return scoring.opportunity_labels(read_risks(spark, tables))


def traffic_lights(spark: SparkSession, tables: str) -> DataFrame:
    return scoring.traffic_lights(read_risks(spark, tables))


def validate_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine report of rows with NULL or out-of-list enumerated values."""
    return scoring.validate_domains(read_risks(spark, tables))


# ---------------------------------------------------------------- register


def register_above_appetite(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The register under the default policy, published as a new table and a CSV export.

    risk_data is read with its fixed schema (a missing column fails the job), and the
    register is written to a fresh folder, never over an input.
    """
    reg = app.risk_register(read_risks(spark, tables), policy(spark, tables))
    return _publish(reg, _out(spark, "register_above_appetite", out_dir), csv=True)


def register_literal_policy(spark: SparkSession, tables: str) -> DataFrame:
    """The register under the 'literal' policy, whose misspelt keys never match environmental risks."""
    return app.risk_register(read_risks(spark, tables), policy(spark, tables, "literal"))


def _register(spark: SparkSession, tables: str) -> DataFrame:
    return app.register_rows(read_risks(spark, tables), policy(spark, tables))


def rating_counts_after_appetite(spark: SparkSession, tables: str) -> DataFrame:
    return summ.rating_counts(_register(spark, tables))


def type_counts_after_appetite(spark: SparkSession, tables: str) -> DataFrame:
    return summ.type_counts(_register(spark, tables))


def owner_register_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Register risks per owner: who holds risks above appetite."""
    return summ.owner_counts(_register(spark, tables))


def heat_maps_after_appetite(spark: SparkSession, tables: str) -> DataFrame:
    return hm.heat_maps_after_appetite(read_risks(spark, tables), policy(spark, tables))


def register_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Rows added to and removed from the stored register when recomputed now."""
    return ch.register_drift(read_register(spark, tables), read_risks(spark, tables), policy(spark, tables))


# ---------------------------------------------------------------- filters and lookups


def filter_dates(
    spark: SparkSession, tables: str, start: _dt.date | None = _dt.date(2024, 1, 1), end: _dt.date | None = REPORT_DAY
) -> DataFrame:
    return flt.filter_dates(read_risks(spark, tables), start, end)


def filter_unit(spark: SparkSession, tables: str, unit: str | None = EXAMPLE_UNIT) -> DataFrame:
    return flt.filter_unit(read_risks(spark, tables), unit)


def filter_owner(spark: SparkSession, tables: str, owner: str | None = EXAMPLE_OWNER) -> DataFrame:
    return flt.filter_owner(read_risks(spark, tables), owner)


def filter_category(spark: SparkSession, tables: str, category: str | None = "External") -> DataFrame:
    """Risks of one category; a risk table without the category column passes whole."""
    raw = read_risks(spark, tables, conform=False)
    return conform_schema(flt.filter_category(raw, category), RISK_SCHEMA, OPTIONAL_RISK_COLUMNS)


def filter_residual_rating(spark: SparkSession, tables: str, rating: str | None = "Critical") -> DataFrame:
    return flt.filter_residual_rating(read_risks(spark, tables), rating)


def filter_trend(
    spark: SparkSession,
    tables: str,
    types: Sequence[str | None] | None = ("Financial Risk", "Operational Risk", None),
    owners: Sequence[str | None] | None = None,
    start: _dt.date | None = _dt.date(2024, 1, 1),
    end: _dt.date | None = REPORT_DAY,
) -> DataFrame:
    return flt.filter_trend(read_risks(spark, tables), types, owners, start, end)


def opportunities(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Risks flagged as opportunities, published with a CSV export."""
    return _publish(flt.opportunities(read_risks(spark, tables)), _out(spark, "opportunities", out_dir), csv=True)


def outside_appetite(spark: SparkSession, tables: str, ratings: Sequence[str] = ("Low", "Moderate")) -> DataFrame:
    return flt.outside_appetite(read_risks(spark, tables), ratings)


def find_risk(spark: SparkSession, tables: str, description: str = EXAMPLE_DESCRIPTION) -> DataFrame:
    return flt.find_risk(read_risks(spark, tables), description)


def find_risk_id(spark: SparkSession, tables: str, description: str = EXAMPLE_DESCRIPTION) -> DataFrame:
    return flt.find_risk_id(read_risks(spark, tables), description)


def risks_newest_first(spark: SparkSession, tables: str) -> DataFrame:
    return order.risks_newest_first(read_risks(spark, tables))


def latest_risk(spark: SparkSession, tables: str, k: int = 1) -> DataFrame:
    return order.latest_risk(read_risks(spark, tables), k)


# ---------------------------------------------------------------- summaries


def date_bounds(spark: SparkSession, tables: str, today: _dt.date | None = REPORT_DAY) -> DataFrame:
    return summ.date_bounds(read_risks(spark, tables), today)


def filter_choices(spark: SparkSession, tables: str) -> DataFrame:
    return summ.filter_choices(read_risks(spark, tables), read_accounts(spark, tables))


def rating_counts(spark: SparkSession, tables: str) -> DataFrame:
    return summ.rating_counts(read_risks(spark, tables))


def type_counts(spark: SparkSession, tables: str) -> DataFrame:
    return summ.type_counts(read_risks(spark, tables))


def risk_dashboard(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Counts by type and residual rating, published with a CSV export."""
    counts = summ.risk_dashboard(read_risks(spark, tables))
    # Files are read back in any order.
    return _publish(counts, _out(spark, "risk_dashboard", out_dir), csv=True).orderBy("risk_type", "residual_risk_rating")


def owner_counts(spark: SparkSession, tables: str) -> DataFrame:
    return summ.owner_counts(read_risks(spark, tables))


def control_owner_counts(spark: SparkSession, tables: str) -> DataFrame:
    return summ.control_owner_counts(read_risks(spark, tables))


def residual_rating_totals(spark: SparkSession, tables: str) -> DataFrame:
    return summ.residual_rating_totals(read_risks(spark, tables))


def residual_rating_share(spark: SparkSession, tables: str) -> DataFrame:
    return summ.residual_rating_share(read_risks(spark, tables))


def status_share(spark: SparkSession, tables: str) -> DataFrame:
    return summ.status_share(read_risks(spark, tables))


def time_open_share(spark: SparkSession, tables: str) -> DataFrame:
    return summ.time_open_share(read_risks(spark, tables))


def opportunity_share(spark: SparkSession, tables: str) -> DataFrame:
    return summ.opportunity_share(read_risks(spark, tables))


def progress_report(spark: SparkSession, tables: str) -> DataFrame:
    return summ.progress_report(read_risks(spark, tables))


def risk_trend(spark: SparkSession, tables: str) -> DataFrame:
    return summ.risk_trend(read_risks(spark, tables))


def heat_maps(spark: SparkSession, tables: str) -> DataFrame:
    return hm.heat_maps(read_risks(spark, tables), policy(spark, tables))


def treatment_kpis(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.treatment_kpis(read_risks(spark, tables))


def kpis_critical(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.kpis_critical(read_risks(spark, tables))


def kpis_high(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.kpis_high(read_risks(spark, tables))


def adequacy_kpi(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.adequacy_kpi(read_risks(spark, tables))


def direction_kpi(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.direction_kpi(read_risks(spark, tables))


def duplicate_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_descriptions(read_risks(spark, tables))


def description_lookalikes(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of descriptions one or two typing mistakes apart, which the insert check takes for different risks."""
    return lookalikes.lookalikes(read_risks(spark, tables))


def lost_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Logged updates and deletes of risks that never existed, each with the description it most likely meant."""
    return lookalikes.lost_changes(read_risks(spark, tables), read_changes(spark, tables))


def repair_labels(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write risk_data with its labels repaired; every value that was no label, and what it became."""
    risks = read_risks(spark, tables)
    storage.write_snapshot(repairs.repair_labels(risks), f"{_out(spark, 'repair_labels', out_dir)}/risk_data")
    return repairs.label_repairs(risks)


def merge_duplicate_risks(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write risk_data with risks that were entered more than once merged into one; the merged risks."""
    risks, folder = read_risks(spark, tables), _out(spark, "merge_duplicate_risks", out_dir)
    merged = storage.write_snapshot(repairs.merged_risks(risks, policy(spark, tables)), f"{folder}/merged")
    storage.write_snapshot(repairs.replace_merged(risks, merged), f"{folder}/risk_data")
    return merged


def time_to_close_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Share of risks still open after so many days, per risk type; open risks count as not closed yet."""
    return summ.time_to_close_curve(read_risks(spark, tables))


def approx_distinct_owners(spark: SparkSession, tables: str) -> DataFrame:
    return quality.approx_distinct_owners(read_risks(spark, tables))


def time_open_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return quality.time_open_quantiles(read_risks(spark, tables))


# ---------------------------------------------------------------- tabs and per-unit views


def trend_report(
    spark: SparkSession,
    tables: str,
    types: Sequence[str | None] | None = None,
    owners: Sequence[str | None] | None = None,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Trend counts after the trend filters, published with the wide CSV export (one column per type)."""
    folder = _out(spark, "trend_report", out_dir)
    long = storage.write_snapshot(tabs.trend_report(read_risks(spark, tables), types, owners, start, end), f"{folder}/table")
    storage.export_csv(summ.trend_wide(long), f"{folder}/csv")
    return long


def risks_overview_report(
    spark: SparkSession,
    tables: str,
    start: _dt.date | None = _dt.date(2023, 1, 1),
    end: _dt.date | None = _dt.date(2025, 12, 31),
    unit: str | None = EXAMPLE_UNIT,
    owner: str | None = None,
) -> DataFrame:
    return tabs.risks_overview_report(read_risks(spark, tables), policy(spark, tables), start, end, unit, owner)


def performance_shares(
    spark: SparkSession,
    tables: str,
    start: _dt.date | None = _dt.date(2023, 1, 1),
    end: _dt.date | None = _dt.date(2025, 12, 31),
    rating: str | None = None,
    owner: str | None = EXAMPLE_OWNER,
) -> DataFrame:
    return tabs.performance_shares(read_risks(spark, tables), start, end, rating, owner)


def unit_rating_counts(spark: SparkSession, tables: str) -> DataFrame:
    return units.unit_rating_counts(read_risks(spark, tables))


def unit_register_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Register rating counts (default policy) for every unit; risks without a unit count in every unit."""
    return units.unit_register_counts(read_risks(spark, tables), policy(spark, tables))


def unit_kpis(spark: SparkSession, tables: str) -> DataFrame:
    return units.unit_kpis(read_risks(spark, tables))


def heat_maps_by_unit(spark: SparkSession, tables: str) -> DataFrame:
    return units.heat_maps_by_unit(read_risks(spark, tables), policy(spark, tables))


# ---------------------------------------------------------------- accounts


def account_status(spark: SparkSession, tables: str, as_of: _dt.date | None = REPORT_DAY) -> DataFrame:
    return acc.account_status(read_accounts(spark, tables), as_of)


def authorize_changes(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Decision per logged change; refused changes are kept with their seq in a side table."""
    folder = _out(spark, "authorize_changes", out_dir)
    decisions = storage.write_snapshot(
        acc.authorize_changes(read_changes(spark, tables), read_accounts(spark, tables)), f"{folder}/decisions"
    )
    storage.write_snapshot(decisions.filter(~F.col("allowed")), f"{folder}/refused")
    return decisions


def refused_change_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Refused logged changes per submitter, action, target and reason, for access audits."""
    return acc.refused_change_summary(read_changes(spark, tables), read_accounts(spark, tables))


def apply_account_changes(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Accounts after the administration log, written as a new accounts snapshot."""
    result = acc.apply_account_changes(read_accounts(spark, tables), read_account_changes(spark, tables))
    return storage.write_snapshot(result, f"{_out(spark, 'accounts', out_dir)}/accounts")


# ---------------------------------------------------------------- keyed edits


def insert_new_risks(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Logged inserts added to risk_data; the existing and inserted rows form a new snapshot."""
    risks = read_risks(spark, tables)
    folder = _out(spark, "insert_new_risks", out_dir)
    inserted = storage.write_snapshot(
        ch.insert_new_risks(risks, read_changes(spark, tables), policy(spark, tables)), f"{folder}/inserted"
    )
    storage.write_snapshot(risks.unionByName(inserted.select(*RISK_COLUMNS)), f"{folder}/risk_data")
    return inserted


def update_risks(spark: SparkSession, tables: str) -> DataFrame:
    return ch.update_risks(read_risks(spark, tables), read_changes(spark, tables), policy(spark, tables))


def delete_risks(spark: SparkSession, tables: str) -> DataFrame:
    return ch.delete_risks(read_risks(spark, tables), read_changes(spark, tables))


def patch_register(spark: SparkSession, tables: str) -> DataFrame:
    return ch.patch_register(read_register(spark, tables), read_changes(spark, tables))


def delete_from_register(spark: SparkSession, tables: str) -> DataFrame:
    return ch.delete_from_register(read_register(spark, tables), read_changes(spark, tables))


def append_register(spark: SparkSession, tables: str) -> DataFrame:
    return ch.append_register(read_register(spark, tables), read_changes(spark, tables), policy(spark, tables))


def _fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Identity of the input files (path, size, modification time) for rerun detection."""
    h = hashlib.sha1()
    for path in paths:
        fs, p = storage._hadoop_path(spark, path)
        found = [f for s in fs.globStatus(p) or [] for f in (fs.listStatus(s.getPath()) if s.isDirectory() else [s])]
        for status in sorted(found, key=lambda s: s.getPath().toString()):
            h.update(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()};".encode())
    return h.hexdigest()[:16]


def bulk_upload_load(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Load every uploaded line into a new risk_data snapshot, all or nothing, rerun-safe.

    The load folder is named after the identity of its input files, so a rerun of
    the same load finds its committed result and adds nothing twice; an attempt that
    stopped half-way has no commit marker and is never read.
    """
    key = _fingerprint(spark, [table_path(tables, "risk_data"), table_path(tables, "risk_upload")])
    root = f"{(out_dir or storage.shared_dir(spark)).rstrip('/')}/bulk_upload_load/{key}"
    loaded = loads.load_upload(spark, read_risks(spark, tables), read_upload(spark, tables), root)
    return loaded.select(*RISK_COLUMNS, "seq")


def screened_upload_load(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Load uploaded lines that keep the entry form's rules, quarantine the others; every line with its faults."""
    inputs = [table_path(tables, name) for name in ("risk_data", "risk_upload", "rating_matrix")]
    root = f"{(out_dir or storage.shared_dir(spark)).rstrip('/')}/screened_upload_load/{_fingerprint(spark, inputs)}"
    lines = loads.load_screened(spark, read_risks(spark, tables), read_upload(spark, tables), policy(spark, tables), root)
    return lines.select("seq", "upload_name", "risk_description", "inherent_risk_rating", "residual_risk_rating", "faults")


def apply_risk_changes(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """One batch of the change log applied to risk_data; the next snapshot and the refused changes are written."""
    result = batches.apply_risk_changes(
        read_risks(spark, tables), read_changes(spark, tables), read_accounts(spark, tables), policy(spark, tables)
    )
    folder = _out(spark, "apply_risk_changes", out_dir)
    storage.write_snapshot(result.refused, f"{folder}/refused")
    return storage.write_snapshot(result.snapshot, f"{folder}/risk_data")


def changes_without_sign_in(spark: SparkSession, tables: str) -> DataFrame:
    """Logged risk changes whose submitter could not have signed in at that moment, to find forged or misattributed edits."""
    return acc.changes_without_sign_in(read_changes(spark, tables), read_accounts(spark, tables), read_account_changes(spark, tables))


def apply_register_changes(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Register-targeted changes applied to the stored register, with role checks."""
    result = batches.apply_register_changes(
        read_register(spark, tables), read_changes(spark, tables), read_accounts(spark, tables), policy(spark, tables)
    )
    folder = _out(spark, "apply_register_changes", out_dir)
    storage.write_snapshot(result.refused, f"{folder}/refused")
    return storage.write_snapshot(result.snapshot, f"{folder}/risk_register")


def rename_chains(spark: SparkSession, tables: str) -> DataFrame:
    return renames.rename_chains(read_risks(spark, tables), read_changes(spark, tables))


def daily_register_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Register size at the end of each day of the change log (default policy)."""
    return replay.daily_register_sizes(
        read_risks(spark, tables), read_changes(spark, tables), read_accounts(spark, tables), policy(spark, tables)
    )


def _histories(spark: SparkSession, tables: str) -> histories.Histories:
    return histories.risk_histories(
        read_risks(spark, tables), read_changes(spark, tables), read_accounts(spark, tables), policy(spark, tables)
    )


def register_history(spark: SparkSession, tables: str) -> DataFrame:
    """The days on which each risk entered and left the register, to show when an exposure arose."""
    return histories.register_history(read_risks(spark, tables), _histories(spark, tables), policy(spark, tables))


def risk_audit_trail(spark: SparkSession, tables: str) -> DataFrame:
    """Who changed which value of which risk, when, from what to what."""
    return histories.audit_trail(read_risks(spark, tables), _histories(spark, tables))


def monthly_risk_movements(spark: SparkSession, tables: str) -> DataFrame:
    """Risks per residual rating at each month's start and end, and how many came, went or were rated anew."""
    return histories.monthly_movements(read_risks(spark, tables), read_changes(spark, tables), _histories(spark, tables))


def owner_overdue_risks(
    spark: SparkSession, tables: str, as_of: str = "2025-12-31", review_days: int = 365
) -> DataFrame:
    """Open register risks of each owner that are due for review, for follow-up lists."""
    return app.owner_overdue_risks(read_risks(spark, tables), policy(spark, tables), as_of, review_days)


# ---------------------------------------------------------------- streams


def stream_change_counts(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Running change counts per day, action and target from the change log read as a stream."""
    return change_log.run_change_counts(spark, table_path(tables, "risk_changes"), _out(spark, "stream_change_counts", out_dir))


def stream_register_alerts(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Alerts for logged inserts and updates above their type's appetite, emitted once each."""
    return change_log.run_register_alerts(
        spark, table_path(tables, "risk_changes"), policy(spark, tables), _out(spark, "stream_register_alerts", out_dir)
    )


def stream_risk_changes(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """risk_data kept current by applying the change log as a stream."""
    return change_log.run_risk_changes(
        spark,
        table_path(tables, "risk_changes"),
        read_risks(spark, tables),
        read_accounts(spark, tables),
        policy(spark, tables),
        _out(spark, "stream_risk_changes", out_dir),
    )


def stream_review_reminders(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """One reminder for each risk that was entered or edited and then left alone for the review period."""
    return reminders.run_review_reminders(
        spark, table_path(tables, "risk_changes"), _out(spark, "stream_review_reminders", out_dir)
    )
