"""DataFrame transformations that are independent of input and output locations."""
