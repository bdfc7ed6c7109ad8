"""Individual steps of the layer jobs, run in isolation to show how each transforms the data."""
