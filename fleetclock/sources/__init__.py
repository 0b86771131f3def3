"""Input schemas and readers, stored tables and exports."""
