"""DataFrame-to-DataFrame transformations that do not manage their own storage."""
