"""Jobs over the catalogue's tables: each takes a session and the folder that
holds the input tables, runs one job, and returns its result DataFrame."""
