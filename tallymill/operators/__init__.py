"""DataFrame transformations, independent of storage paths and file formats."""
