"""Readers of landed tables, log archives, market responses and snapshot sources; warehouse sinks."""
