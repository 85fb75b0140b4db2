"""Jobs composed from the operators, and join planning helpers."""
