"""DataFrame operators for k-center clustering with outliers."""
