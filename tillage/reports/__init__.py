"""Campaign reports about geography, time, retailers, farmers and products."""
