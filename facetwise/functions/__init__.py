"""Column expressions shared by the operators: code lists, keys, parsers and classifiers."""
