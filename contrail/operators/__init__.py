"""DataFrame-to-DataFrame warehouse operators."""
