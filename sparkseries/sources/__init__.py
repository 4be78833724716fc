"""Reading the store's tables and writing new versions of them."""

from sparkseries.sources.tables import read_table
from sparkseries.sources.workspace import new_run_dir, write_table

__all__ = ["read_table", "new_run_dir", "write_table"]
