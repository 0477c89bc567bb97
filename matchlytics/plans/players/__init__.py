"""Player season statistics and ratings."""
