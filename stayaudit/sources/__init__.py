"""Sources and sinks: Avro booking folders, the hotel-weather topic, text lines."""
