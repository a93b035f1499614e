"""Persist plans and their execution events, and read them back."""
