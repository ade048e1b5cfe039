"""Training, evaluating and explaining URL classifiers."""
