"""DataFrame operators: filters, joins, aggregations, sorts, projection."""
