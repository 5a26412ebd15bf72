"""Readers for the message stream, landed export files, an older dead-letter topic and the catalog."""
