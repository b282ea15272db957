"""Point-in-time features for both teams, using only data from before each match or fixture."""
