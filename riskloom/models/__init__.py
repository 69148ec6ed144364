"""Training, loading, scoring and explainability for default prediction models."""
