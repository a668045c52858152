"""DataFrame transformations: models, views, checks and analyses."""
