"""DataFrame transformations that turn captured pages into cleaned postings."""
