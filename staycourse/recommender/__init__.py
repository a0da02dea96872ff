"""Course recommendations that favour historical retention over similarity as dropout risk rises."""
