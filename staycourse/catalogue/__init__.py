"""Course descriptions, embeddings, vector storage and similarity search."""
