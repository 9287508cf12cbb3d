"""Sources and sinks: raw table folders, CSV files and the layered table catalog."""
