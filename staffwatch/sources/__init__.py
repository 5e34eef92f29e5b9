"""Readers for the landing feeds, the message topic and the word lists, and table writers."""
