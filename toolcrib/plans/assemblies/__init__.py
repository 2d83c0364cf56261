"""Jobs on part relationships: assembly structure and interchangeable parts."""
