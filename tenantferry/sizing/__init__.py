"""Migration planning: tenant and plan sizing, batching and cutover scheduling."""
