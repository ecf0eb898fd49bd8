"""Maintenance jobs that update, reorganise and aggregate published tables."""
