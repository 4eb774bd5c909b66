"""Entity extraction and sentiment analysis for clinical notes."""
