"""Sources and sinks: table readers, CSV readers, delivery landing and table writers."""
