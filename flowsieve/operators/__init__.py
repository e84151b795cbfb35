"""DataFrame operators that are independent of storage paths and never modify session config."""
