"""Readers for the landing tables and decoders for their text and JSON payloads."""
