"""Models trained on ingested posts: sentiment, expected likes, user segments, suggestions and topics."""
