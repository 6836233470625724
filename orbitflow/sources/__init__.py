"""Sources and sinks: landed topic tables, live topics, run files and topic sinks."""
