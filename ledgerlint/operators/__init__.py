"""Generic DataFrame operators: per-key selection, alignment, checks, issues, profiling."""
