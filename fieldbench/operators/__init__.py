"""Table operators: DataFrame transformations that are independent of the storage layout."""
