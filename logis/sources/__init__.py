"""Readers of the landed inputs: sale lines, JSON payloads, index and rate pages."""
