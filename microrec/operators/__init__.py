"""DataFrame operators: content scoring, graph analytics, user suggestions, topic models."""
