SELECT key, value, "topic", "partition", "offset", "timestamp", timestampType FROM hotel_weather_topic
