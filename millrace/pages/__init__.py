"""Page view analytics: counts, sessions, audiences and navigation between pages."""
