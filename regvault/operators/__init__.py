"""DataFrame transformations. Each processes all stores and deliveries at once."""
