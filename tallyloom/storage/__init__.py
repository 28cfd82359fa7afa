"""Result storage: shared scratch space, published folders and incrementally loaded tables."""
