"""Training, scoring and explanations for three-class gradient-boosted trees, which MLlib lacks."""
