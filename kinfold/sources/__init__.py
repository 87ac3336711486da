"""Source system mappings, readers for input tables and files, and the output warehouse."""
