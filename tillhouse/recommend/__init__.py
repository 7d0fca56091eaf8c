"""Product recommendations: training, the model registry, evaluation and serving."""
