"""Sources and sinks: CSV files, archives, catalog and database tables, topics and the lake."""
