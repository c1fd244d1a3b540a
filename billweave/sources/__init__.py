"""Reading and writing: raw report tables and folder trees, small tables, text tables."""
