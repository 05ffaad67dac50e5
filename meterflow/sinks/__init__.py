"""Writers: key/value outputs, keyed tables and JDBC tables."""
