"""Models trained on the tick feed, using DataFrames for features and Spark ML for fitting."""
