"""Search strategies for retrieving catalog items for a batch of request lines."""
