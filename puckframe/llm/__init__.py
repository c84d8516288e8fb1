"""Text operators for preparing training data at scale."""
