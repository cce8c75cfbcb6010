"""DataFrame-to-DataFrame transformations. These do not read or write user files."""
