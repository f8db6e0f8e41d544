"""Reports over landed posts and the star schema. Each report takes DataFrames and returns a DataFrame."""
