"""Generic operators: keyed writes, skew-safe joins, sequences, graphs, sketches."""
