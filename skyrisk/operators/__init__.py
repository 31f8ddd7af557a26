"""DataFrame operators: staging, joins, forecast parsing, scoring and table checks."""
