"""DataFrame transformations used to compose the layer jobs."""
