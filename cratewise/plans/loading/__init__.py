"""Jobs that load files into warehouse tables and keep those tables up to date."""
