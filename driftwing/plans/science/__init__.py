"""Quality control and derived quantities on the archived profiles."""
