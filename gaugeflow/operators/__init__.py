"""DataFrame-to-DataFrame transformations of gauge data. None of them writes output."""
