"""DataFrame operators shared by the jobs; each works on batch and streaming input
unless its docstring says otherwise."""
