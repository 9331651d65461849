"""Readers for the operational data, and writers for the lake and its serving layer."""
