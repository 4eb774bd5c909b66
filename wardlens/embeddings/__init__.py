"""Word and note embeddings, nearest-neighbour search and 2D projections."""
