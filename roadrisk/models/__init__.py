"""Models trained on earlier data and evaluated on later data."""
