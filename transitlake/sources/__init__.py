"""Readers and writers: the topic, the lake tables and the map database."""
