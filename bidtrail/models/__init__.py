"""Statistical models of prices and bidding behaviour."""
