"""Sources: message logs (Kafka or landed files), JSON arrays, CSV and JDBC tables."""
