"""DataFrame operators of the archive job, grouped by the data they work on."""
