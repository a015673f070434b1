"""Jobs: the full reload, report and dashboard batches, incremental loads,
and one function per query that reads the tables of a data folder."""
