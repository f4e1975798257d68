"""DataFrame -> DataFrame operators with key, time and value columns as parameters."""
