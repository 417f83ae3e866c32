"""Sources and sinks: the table folder, the snapshot archive, the topic, JDBC."""
