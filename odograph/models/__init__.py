"""Models trained on the fleet's historical data."""
