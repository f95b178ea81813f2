"""DataFrame -> DataFrame operators. Stateless ones work on batch and streaming frames alike."""
