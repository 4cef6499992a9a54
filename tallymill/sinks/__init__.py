"""Writers for text reports, their line layouts, and keyed tables that support upserts."""
