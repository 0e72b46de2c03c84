"""DataFrame operators for revision feeds, link graphs, ranks and words."""
