"""Graph operators and iterative algorithms over vertex and edge DataFrames."""
