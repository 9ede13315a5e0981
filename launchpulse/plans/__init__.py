"""Plans: the jobs and reports, each a function of DataFrames to DataFrames."""
