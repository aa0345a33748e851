"""Sources and sinks: landed tables, change-feed deliveries, keyed scans, JSON export."""
