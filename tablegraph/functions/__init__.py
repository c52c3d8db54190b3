"""Column-level building blocks: keys, header annotations and CSV text."""
