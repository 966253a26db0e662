"""Writers: managed Parquet tables, views, partitioned and repartitioned
files, JSON Lines, relational tables and stream sinks."""
