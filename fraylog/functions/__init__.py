"""Column-expression helpers: nested lookups, time parsing, exact rounding, rules."""
