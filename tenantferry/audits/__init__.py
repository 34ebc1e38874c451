"""Read-only checks to run before and after a migration.

When only counts are needed, tables are pre-aggregated to one row per name so that downstream joins avoid
wide rows and skewed keys.
"""
