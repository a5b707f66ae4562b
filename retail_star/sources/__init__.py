"""Sources and sinks: raw tables, landed feeds, CSV export and versioned tables."""
