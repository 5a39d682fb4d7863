"""DataFrame-to-DataFrame transformations. They only write to the scratch directory."""
