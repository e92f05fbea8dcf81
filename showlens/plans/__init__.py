"""Multi-step jobs that build warehouse tables and keep them up to date."""
