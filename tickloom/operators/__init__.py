"""DataFrame-to-DataFrame transformations. Reading inputs and writing results is left to the caller."""
