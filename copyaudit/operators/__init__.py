"""DataFrame operators: side preparation, key and value checks, ordering, schema checks."""
