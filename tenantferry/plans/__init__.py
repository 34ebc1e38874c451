"""Migration plan execution: scoping, backup, purge, restore and supporting jobs."""
