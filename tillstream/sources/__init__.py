"""Readers and writers for input tables, topics, JSON messages, Avro files and stored results."""
