"""DataFrame operators: keyed tables, filters, joins, aggregates and ordering."""
