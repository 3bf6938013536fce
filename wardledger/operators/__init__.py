"""DataFrame transformations. Operators do not read or write warehouse tables."""
