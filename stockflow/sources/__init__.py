"""Readers: landed tables, snapshot files, workbooks and file listings."""
