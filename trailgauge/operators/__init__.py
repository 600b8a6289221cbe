"""DataFrame-to-DataFrame transformations. They compose with ``DataFrame.transform`` and take no paths."""
