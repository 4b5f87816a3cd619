SELECT "topic", "partition", "offset", "timestamp", v AS value, _reason AS reason
FROM hotels WHERE _reason IS NOT NULL
