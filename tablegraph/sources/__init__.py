"""Reading source tables and bundle files."""
