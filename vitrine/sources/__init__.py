"""Sources and sinks: catalogue tables, CSV feeds, JSON items, keyed tables."""
