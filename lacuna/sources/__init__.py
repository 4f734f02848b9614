"""Readers and writers: survey sheets, role table and CSV exports."""
