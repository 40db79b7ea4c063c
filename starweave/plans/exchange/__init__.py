"""Jobs that read and write text formats used by external tools."""
