"""Input readers and table storage: datasets, line-delimited files, the data lake and scratch space."""
