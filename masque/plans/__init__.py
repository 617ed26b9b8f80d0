"""Plans: the report, storage of the persons table, views and whole runs."""
