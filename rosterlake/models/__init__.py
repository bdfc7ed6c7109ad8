"""Models trained on roster data. Each is fitted on counts, so training costs one aggregation."""
