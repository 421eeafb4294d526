"""Jobs that write: the clean lines, the star schema, the report datasets and merges."""
