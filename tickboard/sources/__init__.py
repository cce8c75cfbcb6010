"""Sources and sinks: tick files and tables, boards, topics and exported files."""
