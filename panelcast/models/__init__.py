"""Parallel training, tuning and inference with one model per DataFrame key."""
