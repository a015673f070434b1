"""Readers and writers: warehouse tables by name, the CSV export, daily drop
files held as text lines, and the table writers (replace, clustered layout,
JDBC export)."""
