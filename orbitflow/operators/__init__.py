"""DataFrame -> DataFrame operators over records, hits, files and commits."""
