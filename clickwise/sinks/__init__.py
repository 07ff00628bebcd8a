"""Writers: text archives, hourly folders, keyed tables with upserts and JDBC."""
