"""Jobs taking (spark, data_dir): read the landed tables, run the operators and write the results."""
