"""Models trained on the reviews: topics, sentiment, ratings and anomaly types."""
