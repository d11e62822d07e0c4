"""DataFrame building blocks: features, clustering, batching, slices, sketches."""
