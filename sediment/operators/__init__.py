"""DataFrame -> DataFrame transforms: cleaning, aggregation, joins, spatial and run analytics."""
