"""Near-duplicate detection using SimHash fingerprints."""

from riskloom.llm.simhash.duplicates import drop_near_duplicates, near_duplicate_groups
from riskloom.llm.simhash.fingerprints import fingerprint

__all__ = ["drop_near_duplicates", "fingerprint", "near_duplicate_groups"]
