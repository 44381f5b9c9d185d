"""Jobs of the mart: pipelines over staging tables that return DataFrames."""
