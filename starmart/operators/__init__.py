"""Schema-independent DataFrame operators: filters, joins, merges, keys, checks."""
