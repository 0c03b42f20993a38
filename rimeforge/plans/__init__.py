"""Dictionary jobs. Each takes DataFrames or a release and returns a DataFrame or a release."""
