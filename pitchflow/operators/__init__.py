"""Layer transformations and the distributed operators they use. None of them references a table name or path."""
