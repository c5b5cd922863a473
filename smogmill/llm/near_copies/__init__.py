"""Near-duplicate detection: sketches, LSH banding, exact verification and connected components."""
