"""DataFrame operators and fitted stages. They take DataFrames and are independent of the storage layer."""
