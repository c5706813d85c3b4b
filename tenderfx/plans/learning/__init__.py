"""Machine learning and text mining queries over the tenders."""
