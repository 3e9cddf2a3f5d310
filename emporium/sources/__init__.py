"""Reading the raw export and storing warehouse tables."""
