"""Where log objects come from: the store tables and the named data source."""
