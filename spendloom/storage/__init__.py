"""Storage layer for job output: keyed Parquet tables and the warehouse that contains them."""
