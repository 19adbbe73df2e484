"""Jobs: ingest raw landing data into the lake, publish the behaviour and usage tables, rebuild the
summary tables, and run them all in order."""
