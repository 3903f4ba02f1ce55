"""Structured Streaming jobs that keep stored tables and daily revenue current from connector pages."""
