"""Structured Streaming counters: word, event, tag and error-rate counts over landed records."""
