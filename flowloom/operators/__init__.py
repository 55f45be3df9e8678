"""DataFrame transformations that take tables and settings and are independent of storage paths."""
