"""Sources and sinks: input tables, the data lake, message topics and job-managed tables."""
