"""Training, scoring, evaluating and explaining share models."""
