"""Readers and writers: named tables, text logs, model folders and CSV reports."""
