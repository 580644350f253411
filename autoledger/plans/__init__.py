"""Multi-step plans: layer builds, the monthly run, replays and the dashboard view."""
