"""Sources and sinks: given tables, raw lines, JSON day folders, snapshot store, catalog, generator."""
