"""DataFrame -> DataFrame operators.  Column names and constants are parameters."""
