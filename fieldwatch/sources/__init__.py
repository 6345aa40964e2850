"""Readers and writers: tables, the topic, lake layouts, CSV reports, a generator."""
