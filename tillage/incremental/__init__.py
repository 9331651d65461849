"""Idempotent jobs that apply change feeds to stored tables."""
