"""DataFrame operators: each takes and returns DataFrames, fitting state where needed."""
