"""DataFrame-to-DataFrame transformations, each of which processes all runs at once."""
