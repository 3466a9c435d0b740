"""DataFrame operators of the catalogue: layers, reports, merges, checks."""
