"""DataFrame operators: flattening, expectations, roll-ups, ordered and graph helpers."""
