"""DataFrame building blocks: prefix groups, catalog matching, reports,
batching, data-quality figures, sketches and learned models."""
