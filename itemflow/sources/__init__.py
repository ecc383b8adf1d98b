"""Sources and sinks: the landing folder, the stored tables and their writers."""
