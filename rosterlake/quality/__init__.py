"""Data quality: delivery profiling and checks for issues the layer rules do not catch."""
