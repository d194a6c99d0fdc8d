"""DataFrame operators: each takes and returns DataFrames and plans as ordinary Spark stages."""
