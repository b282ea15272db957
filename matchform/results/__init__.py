"""Validate and deduplicate raw match lines and feed messages into one result per match."""
