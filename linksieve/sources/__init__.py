"""Data I/O: schemas, input tables, CSV import and export, and tables that support upserts."""
