"""Writing graph bundles."""
