"""Diabetes risk prompt construction and batch LLM inference."""
