"""Sources and sinks: input tables, stored tables, scratch space, files and HTTP."""
