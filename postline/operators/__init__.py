"""DataFrame operators: each takes and returns DataFrames and works on batch
and streaming input alike unless its docstring says otherwise."""
