"""Generic DataFrame operators: load checks, keys, folds, graph traversal, latest-version picks and sketches."""
