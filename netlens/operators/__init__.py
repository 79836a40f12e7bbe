"""DataFrame-to-DataFrame transformations, independent of storage paths and the system clock."""
