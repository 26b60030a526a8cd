"""Schema definitions for raw files, source tables, working tables and the star schema."""
