"""Standings, streaks and strength ratings, computed from deduplicated match results."""
