"""Readers of raw inputs (explicit schemas), landing of collector output, and re-aimed collectors."""
