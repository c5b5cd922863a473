"""DataFrame transformations for the warehouse, and the generic operators they are built on."""
