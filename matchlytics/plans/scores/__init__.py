"""Player scores from the event archive."""
