"""DataFrame transformations for cleaning, splitting, statistics and accuracy metrics."""
