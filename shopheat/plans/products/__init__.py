"""Product hot lists over the archive, and how they change over time."""
