"""Reading and writing the landed tables, the star schema, CSV files and JDBC databases."""

from orderlens.sources.tables import Star, read_export_files, read_order_lines, read_star, read_table

__all__ = ["Star", "read_export_files", "read_order_lines", "read_star", "read_table"]
