"""Revenue reports by period, location and category, and the data-quality report."""
