"""Table schemas and readers for the star schema and the catalogue feed."""

from salescope.sources.tables import (
    CATALOGUE_COLUMNS,
    SCHEMAS,
    StarTables,
    load_star,
    read_table,
    table_path,
)

__all__ = ["CATALOGUE_COLUMNS", "SCHEMAS", "StarTables", "load_star", "read_table", "table_path"]
