"""Models trained on the registry data and the crawl logs."""
