"""verdure: leaf-disease classification data work as Spark DataFrame jobs.

The library turns label manifests, raw image files, scoring output, training
logs, frozen features and saved classifier heads into clean tables, metrics,
training histories, ensembles and image tensors.  Every job is a lazy
DataFrame plan; NumPy appears only inside Arrow-batched tasks for per-image
pixel kernels and per-partition gradient partials.
"""

from verdure.classes import CLASS_NAMES, NUM_CLASSES

__all__ = ["CLASS_NAMES", "NUM_CLASSES"]
