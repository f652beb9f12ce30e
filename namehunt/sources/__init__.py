"""Sources and sinks: the topic, the crawler's fetch log, CSV folders and versioned tables."""
