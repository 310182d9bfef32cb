"""Reading the register tables and writing snapshots and exports."""

from riskframe.sources.tables import (
    read_table,
    read_risks,
    read_register,
    read_upload,
    read_changes,
    read_accounts,
    read_account_changes,
    read_appetite,
    read_matrix,
)
from riskframe.sources.storage import (
    shared_dir,
    ensure_checkpoint_dir,
    new_output_dir,
    write_snapshot,
    is_committed,
    export_csv,
)
from riskframe.sources.jdbc import read_jdbc_table, write_jdbc_table

__all__ = [
    "read_table",
    "read_risks",
    "read_register",
    "read_upload",
    "read_changes",
    "read_accounts",
    "read_account_changes",
    "read_appetite",
    "read_matrix",
    "shared_dir",
    "ensure_checkpoint_dir",
    "new_output_dir",
    "write_snapshot",
    "is_committed",
    "export_csv",
    "read_jdbc_table",
    "write_jdbc_table",
]
