"""Models trained on the catalog and labelled requests. They rank and classify, but never generate part numbers."""
