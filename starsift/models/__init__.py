"""Models fitted to review data: linear systems, regression, clustering and topic models."""
