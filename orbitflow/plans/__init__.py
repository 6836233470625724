"""Complete jobs over a folder of tables: each takes (spark, tables_dir) and
returns a DataFrame. The folder holds daq_messages.parquet (a landed topic),
raw_files.parquet (recorded run files) and consumer_commits.parquet (the
commit log of the detector topic's consumer groups)."""
