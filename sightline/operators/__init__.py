"""DataFrame-to-DataFrame operators: loads, staging, features, explorer aggregates, checks."""
