"""Models trained on the prepared datasets: detectors, clustering and address embeddings."""
