"""The analytics and lake jobs, each a function of DataFrames plus ``query_*`` wrappers over a data folder."""
