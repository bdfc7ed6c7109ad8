"""Readers and writers for the inbox, storage layers, Gold releases and CSV reports."""
