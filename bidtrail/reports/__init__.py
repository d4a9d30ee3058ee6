"""Read-only reports on bidding, the market, crawl health and data quality."""
