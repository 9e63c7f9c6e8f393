"""Reading and writing tables, run state and reports on any Hadoop-compatible file system."""
