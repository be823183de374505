"""DataFrame operators: spatial join, location flag, facets, graphs and clustering."""
