"""The jobs a data team runs, as plans over DataFrames (no I/O in here except where noted)."""
