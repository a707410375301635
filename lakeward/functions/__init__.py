"""Column-expression builders shared by the operators (rules, levels, CSV text)."""
