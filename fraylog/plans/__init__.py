"""Table definitions and multi-step flows built from the operators."""
