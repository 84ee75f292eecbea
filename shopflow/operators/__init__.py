"""DataFrame-in, DataFrame-out transformations of the event flow."""
