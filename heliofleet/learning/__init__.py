"""Models trained on the fleet's historical data, exposed as DataFrame transformations."""
