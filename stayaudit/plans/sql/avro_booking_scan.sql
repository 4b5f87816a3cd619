SELECT * EXCLUDE (_ci, _co) FROM scan
