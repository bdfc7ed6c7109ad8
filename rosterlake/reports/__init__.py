"""Reporting tables built on Gold: population by centre and its monthly trends."""
