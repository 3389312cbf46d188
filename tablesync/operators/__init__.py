"""Pure DataFrame transforms of the migration, sync and reconciliation flows."""
