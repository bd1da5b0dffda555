SELECT * FROM label_usage
