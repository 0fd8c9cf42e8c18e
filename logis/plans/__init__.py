"""Runnable views and jobs over a folder of landed tables, and the snapshot store."""
