"""Station health, outages and nearest neighbours."""
