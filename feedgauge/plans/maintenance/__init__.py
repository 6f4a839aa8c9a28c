"""Loading, archiving, auditing and incrementally updating tables."""
