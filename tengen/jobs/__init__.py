"""End-to-end jobs. Each takes DataFrames or feeds as input and writes its results to an output directory."""
