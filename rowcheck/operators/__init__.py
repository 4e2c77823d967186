"""DataFrame operators: rules, row validation, keys, nested documents, checks, schemas."""
