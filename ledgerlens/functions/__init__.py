"""Column expressions and vectorised numeric helpers shared by the operators."""
