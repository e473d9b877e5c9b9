"""Jobs: the daily run, the warehouse refresh and the reports, as (spark, data_dir) functions."""
