"""Column-level building blocks: time arithmetic, band statistics and text rendering."""
