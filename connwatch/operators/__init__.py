"""DataFrame operators: records, keyed tables, features, models, metrics, offsets."""
